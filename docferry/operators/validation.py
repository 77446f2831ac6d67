"""Validate schemaless documents against declarative rules.

The rules compile to a single column expression. Each body is parsed once, only the members
referenced by a rule are extracted, and no shuffle is required.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    flatten,
    inline_outer,
    is_variant_null,
    isnotnull,
    lit,
    map_keys,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from docferry.functions.arrays import let
from docferry.functions.columns import as_list, unique_column_name
from docferry.functions.json import (
    JSON_TYPES,
    convert_variant,
    elements,
    is_json_type,
    get_member,
    members,
    escape_pointer_token,
)
from docferry.functions.parsing import parse_json, parse_members
from docferry.plans.once import with_column_no_inline

NOT_OBJECT = "not_object"
MISSING = "missing"
WRONG_KIND = "wrong_kind"
BAD_VALUE = "bad_value"
UNEXPECTED = "unexpected"

VIOLATIONS_TYPE = "array<struct<json_pointer: string, problem: string>>"

_OPTIONS_BY_KIND = {
    "object": ("members", "closed"),
    "array": ("items", "min_items", "max_items"),
    "string": ("date", "pattern", "one_of"),
    "number": ("minimum", "maximum", "integer"),
}


@dataclass(frozen=True)
class Rule:
    """Validation constraints for a single JSON value."""

    kind: str | Sequence[str]
    """Allowed JSON types: one or more of object, array, string, number and boolean."""

    required: bool = True
    """Whether an absent or null value is reported as `missing`."""

    members: Mapping[str, "Rule"] = field(default_factory=dict)
    closed: bool = False
    """Whether object members without a rule are reported as `unexpected`."""

    items: "Rule | None" = None
    min_items: int | None = None
    max_items: int | None = None

    date: bool = False
    """Whether a string must be a valid date in `yyyy-MM-dd` format."""

    pattern: str | None = None
    """A regular expression that must match the entire string."""

    one_of: Sequence[str] | None = None

    minimum: float | None = None
    maximum: float | None = None
    integer: bool = False
    """Whether a number must be an integer that fits in 64 bits."""

    def __post_init__(self):
        kinds = as_list(self.kind)
        if not kinds or not set(kinds) <= set(JSON_TYPES):
            raise ValueError(
                f"A rule's kind is among {', '.join(JSON_TYPES)}, unlike {self.kind!r}"
            )
        for kind, options in _OPTIONS_BY_KIND.items():
            for option in options:
                value = getattr(self, option)
                if (
                    kind not in kinds
                    and value is not None
                    and value is not False
                    and value != {}
                ):
                    raise ValueError(f"Only a rule of kind {kind} can have {option}")

    @classmethod
    def of(cls, spec: "Rule | Mapping | str") -> "Rule":
        """Build a rule from a JSON type name or a mapping of field names to values."""
        if not isinstance(spec, Mapping):
            return spec if isinstance(spec, Rule) else cls(spec)
        if unknown := set(spec) - {option.name for option in fields(cls)}:
            raise ValueError(f"A rule has no option {', '.join(sorted(unknown))}")
        member_rules = {
            name: cls.of(rule) for name, rule in spec.get("members", {}).items()
        }
        item_rule = cls.of(spec["items"]) if "items" in spec else None
        return cls(**{"kind": (), **spec, "members": member_rules, "items": item_rule})


Rules = Mapping[str, Rule | Mapping | str]
"""Rules for a body's top-level members, keyed by case-sensitive member name."""


def with_violations(docs: DataFrame, rules: Rules, closed: bool = False) -> DataFrame:
    """Add a `violations` array column of `json_pointer` (RFC 6901) and `problem` structs.

    A body that is not a valid JSON object gets a single `not_object` violation. The contents of a
    value of the wrong type are not validated. Members without a rule are allowed unless `closed`.
    """
    root_rule = Rule.of({"kind": "object", "members": rules, "closed": closed})
    root_pointer = lit("")
    parsed_name = unique_column_name(docs, "parsed")
    parsed = col(parsed_name)
    if closed:
        docs = with_column_no_inline(docs, parsed_name, parse_json("content"))
        violations = when(
            is_json_type(parsed, "object"),
            _validate_object(parsed, root_pointer, root_rule),
        )
    else:
        parsed_members = parse_members(
            "content", list(rules), _needs_exact_precision(root_rule)
        )
        docs = with_column_no_inline(docs, parsed_name, parsed_members)
        values = (parsed[f"m{index}"] for index in range(len(rules)))
        violations = when(
            parsed.isNotNull(), _validate_members(values, root_pointer, root_rule)
        )
    return docs.withColumn(
        "violations", violations.otherwise(_single_violation(root_pointer, NOT_OBJECT))
    ).drop(parsed_name)


def explode_violations(validated_df: DataFrame) -> DataFrame:
    """Explode `with_violations` output into rows of `uri`, `json_pointer` and `problem`."""
    # An inner explode would make Spark evaluate the array again to check whether it is empty.
    return validated_df.select("uri", inline_outer("violations")).filter(
        isnotnull("problem")
    )


def _validate_value(value: Column, pointer: Column, rule: Rule) -> Column:
    validators = {"object": _validate_object, "array": _validate_array}
    is_absent = value.isNull() | is_variant_null(value)
    violations = when(
        is_absent,
        _single_violation(pointer, MISSING) if rule.required else _empty_violations(),
    )
    for kind in as_list(rule.kind):
        parts = [validators[kind](value, pointer, rule)] if kind in validators else []
        if conditions := list(_bad_value_conditions(value, kind, rule)):
            parts.append(
                when(
                    reduce(or_, conditions), _single_violation(pointer, BAD_VALUE)
                ).otherwise(_empty_violations())
            )
        violations = violations.when(
            is_json_type(value, kind), concat(*parts or [_empty_violations()])
        )
    return violations.otherwise(_single_violation(pointer, WRONG_KIND))


def _validate_object(value: Column, pointer: Column, rule: Rule) -> Column:
    violations = _validate_members(
        (get_member(value, [name]) for name in rule.members), pointer, rule
    )
    if not rule.closed:
        return violations
    allowed_keys = lit(list(rule.members)).cast("array<string>")
    extra_keys = array_except(map_keys(members(value)), allowed_keys)
    return concat(
        violations,
        flatten(
            transform(
                extra_keys,
                lambda name: _single_violation(
                    _child_pointer(pointer, name), UNEXPECTED
                ),
            )
        ),
    )


def _validate_members(values: Iterator[Column], pointer: Column, rule: Rule) -> Column:
    def validate_member(value: Column, name: str) -> Column:
        member_pointer = _child_pointer(pointer, lit(name))
        return let(
            value,
            lambda bound: _validate_value(bound, member_pointer, rule.members[name]),
        )

    return concat(_empty_violations(), *map(validate_member, values, rule.members))


def _validate_array(value: Column, pointer: Column, rule: Rule) -> Column:
    def validate_item(item: Column, index: Column) -> Column:
        return _validate_value(
            item, concat_ws("/", pointer, index.cast("string")), rule.items
        )

    return (
        flatten(transform(elements(value), validate_item))
        if rule.items
        else _empty_violations()
    )


def _bad_value_conditions(value: Column, kind: str, rule: Rule) -> Iterator[Column]:
    """Yield the conditions under which a value of the correct type is reported as `bad_value`."""
    if kind == "array":
        yield from _out_of_range_conditions(
            size(elements(value)), rule.min_items, rule.max_items
        )
    elif kind == "number":
        yield from _out_of_range_conditions(
            try_variant_get(value, "$", "double"), rule.minimum, rule.maximum
        )
        if rule.integer:
            yield convert_variant(value, "bigint").isNull()
    elif kind == "string":
        if rule.date:
            yield convert_variant(value, "date").isNull()
        if rule.pattern is not None:
            yield ~convert_variant(value, "string").rlike(rf"\A(?:{rule.pattern})\z")
        if rule.one_of is not None:
            yield ~convert_variant(value, "string").isin(list(rule.one_of))


def _out_of_range_conditions(
    number: Column, minimum: float | None, maximum: float | None
) -> Iterator[Column]:
    if minimum is not None:
        yield number < minimum
    if maximum is not None:
        yield number > maximum


def _needs_exact_precision(rule: Rule) -> bool:
    """Return whether this rule or any nested rule needs more precision than a double provides."""
    nested_rules = filter(None, [*rule.members.values(), rule.items])
    return rule.integer or any(map(_needs_exact_precision, nested_rules))


def _child_pointer(pointer: Column, name: Column) -> Column:
    return concat_ws("/", pointer, escape_pointer_token(name))


def _single_violation(pointer: Column, problem: str) -> Column:
    return array(struct(pointer.alias("json_pointer"), lit(problem).alias("problem")))


def _empty_violations() -> Column:
    return array().cast(VIOLATIONS_TYPE)
