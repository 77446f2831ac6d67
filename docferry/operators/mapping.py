"""Turning tables into nested documents by a mapping that is declared in settings.

    table = "orders"
    key = "id"
    uri = "/orders/{}.json"
    collections = ["order"]

    [members]
    placed = { column = "placed_at", type = "date" }
    buyer = { lookup = "people", on = { buyer_id = "id" }, column = "name" }
    lines = { children = "items", on = { id = "order_id" }, members = { sku = "code", n = "qty" } }
    version = { constant = 2 }

A member is a column's name, or a table with one of

- `column`, and maybe a `type` to cast it to; what does not fit becomes null;
- `constant`, any value;
- `members`, an object, which with `rest = true` also gets all other columns but those in `drop`.

With `lookup` or `children` and `on`, that value is made from the rows of another table. A lookup
gives null without a match, and of several matches the greatest. Children give an array that ascends
by its members, or by those in `order_by`; `count_as` stores its length beside the document. All of
these nest to any depth.

With `collection` in place of `table`, documents are rewritten. They keep all members but those in
`drop`, a member that is given as a name is renamed, and `column` and `on` name paths in the body.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from docferry.functions.columns import as_list, column
from docferry.functions.encoding import to_json_literal, to_json_value
from docferry.functions.json import convert_variant
from docferry.functions.tags import to_tag_array
from docferry.operators.collections import tag_collections
from docferry.operators.encoding import json_lists, row_key
from docferry.operators.extraction import Member, extract_fields
from docferry.operators.loading import key_reject_reason, build_reject_records
from docferry.operators.rewriting import transform_documents
from docferry.plans.joins import prepare_join_keys, salted_join
from docferry.plans.scratch import materialize
from docferry.plans.sizes import repartition_small_input

NO_PARENT = "no_parent"

MAX_SHORT_LIST = 10_000
"""The most children of one parent that a single task sorts. Longer lists are shared out."""

TableReader = Callable[[str], DataFrame]
"""Reads a table by its name, and raises `LookupError` if there is none."""

_OBJECT = {"members", "rest", "drop"}
_OPTIONS = {
    "table": {"table", "key", "uri", "collections", "newest_by", "unique", *_OBJECT},
    "collection": {"collection", "collections", "members", "drop"},
    "lookup": {"lookup", "on"},
    "children": {"children", "on", "order_by", "count_as"},
    "column": {"column", "type"},
    "constant": {"constant"},
    "members": _OBJECT,
    "rest": _OBJECT,
}
_ROW, _KEY = "_row", "_key"


class MappingError(ValueError):
    """A mapping is malformed, or names a table or column that does not exist."""


class MappingResult(NamedTuple):
    docs: DataFrame
    rejects: DataFrame | None


class _MemberValue(NamedTuple):
    column: Column
    is_text: bool = False
    """Whether it is JSON text already. All else stays typed, to be encoded in one call."""

    def text(self) -> Column:
        return (
            coalesce(self.column, lit("null"))
            if self.is_text
            else to_json_value(self.column)
        )


def map_tables(mapping: Mapping, tables: TableReader) -> MappingResult:
    """A document per key of the mapping's table, and the rows without a key or without a parent.

    Of rows with one key the greatest `newest_by` wins; `unique = true` spares that shuffle. The
    whole mapping is checked before any job runs.
    """
    _require_options(mapping, "The mapping", "table")
    rows = _table(tables, mapping["table"], "The mapping")
    key = mapping.get("key", rows.columns[0])
    order = as_list(mapping.get("newest_by"))
    _require_columns(rows, [key, *order], "The mapping")
    prefix, has_key, suffix = mapping.get("uri", "{}").partition("{}")
    if not has_key:
        raise MappingError("The mapping's uri needs {} in the place of the key")
    _validate_members(mapping, rows, tables, "")

    reason = key_reject_reason(rows, key)
    builder = _DocumentBuilder(tables, [build_reject_records(rows, reason)])
    keyed = rows.filter(reason.isNull())
    parents = _pack_rows(keyed, mapping, row_key(rows, key), order)
    if not mapping.get("unique"):
        newest = struct(*(col(_ROW)[name] for name in order), to_json_value(col(_ROW)))
        parents = parents.groupBy(_KEY).agg(max_by(_ROW, newest).alias(_ROW))
    joined, values = builder.members(mapping, parents, rows.columns)
    docs = joined.select(
        concat(lit(prefix), _KEY, lit(suffix)).alias("uri"),
        _build_json_object(values).text().alias("content"),
        to_tag_array(as_list(mapping.get("collections"))).alias("collections"),
        *map(column, get_count_columns(mapping)),
    )
    return MappingResult(docs, reduce(DataFrame.union, builder.rejects))


def map_documents(
    mapping: Mapping, docs: DataFrame, tables: TableReader
) -> MappingResult:
    """The documents with their members rewritten; a body that is no JSON object stays as it is."""
    _require_options(mapping, "The mapping", "collection")
    declared = mapping.get("members", {})
    rename = {old: new for new, old in declared.items() if isinstance(old, str)}
    computed = {
        "members": {
            n: spec for n, spec in declared.items() if not isinstance(spec, str)
        }
    }
    types = _resolve_member_types(computed, tables, "")
    fields = {f"_member_{n}": Member(path, types[path]) for n, path in enumerate(types)}
    row = struct(*(col(name).alias(member.path) for name, member in fields.items()))
    parents = extract_fields(docs, fields) if fields else docs
    parents = parents.withColumns({_ROW: row, _KEY: col("uri")}).drop(*fields)
    _validate_members(computed, parents.select(f"{_ROW}.*"), tables, "")

    builder = _DocumentBuilder(tables, [])
    joined, values = builder.members(
        computed, materialize(parents) if fields else parents, []
    )
    assign = {name: value.text() for name, value in values.items()}
    edited = transform_documents(joined, as_list(mapping.get("drop")), rename, assign)
    edited = edited.select(
        *map(column, dict.fromkeys([*docs.columns, *get_count_columns(computed)]))
    )
    if tags := as_list(mapping.get("collections")):
        edited = tag_collections(edited, *tags)
    return MappingResult(
        edited, reduce(DataFrame.union, builder.rejects) if builder.rejects else None
    )


def get_count_columns(mapping: Mapping) -> list[str]:
    """The columns in which the mapping stores the lengths of its top-level arrays."""
    return [
        spec["count_as"]
        for spec in _members(mapping, []).values()
        if "count_as" in spec
    ]


class _DocumentBuilder:
    """Joins rows, given as a `_KEY` and a struct `_ROW`, with whatever their members need."""

    def __init__(self, tables: TableReader, rejects: list[DataFrame]):
        self._tables = tables
        self.rejects = rejects
        self._numbers = count()

    def members(
        self,
        spec: Mapping,
        rows: DataFrame,
        columns: Sequence[str],
        bare: DataFrame | None = None,
    ) -> tuple[DataFrame, dict[str, _MemberValue]]:
        """`bare` is the rows before any join, from which their keys are cheaper to read."""
        values, bare = {}, bare or rows
        for name, member in _members(spec, columns).items():
            if "lookup" in member:
                rows, values[name] = self._lookup(member, rows, bare)
            elif "children" in member:
                rows, values[name] = self._children(member, rows, bare)
            else:
                rows, values[name], _ = self._own(member, rows, columns, bare)
        return rows, values

    def _own(
        self,
        spec: Mapping,
        rows: DataFrame,
        columns: Sequence[str],
        bare: DataFrame | None = None,
    ) -> tuple[DataFrame, _MemberValue, dict[str, _MemberValue]]:
        """The value that each row makes of itself, and the parts by which that can be ordered."""
        if "constant" in spec:
            value = _MemberValue(lit(to_json_literal(spec["constant"])), is_text=True)
        elif "column" in spec:
            source = col(_ROW)[spec["column"]]
            value = _MemberValue(
                source.try_cast(spec["type"]) if "type" in spec else source
            )
        else:
            rows, values = self.members(spec, rows, columns, bare)
            return rows, _build_json_object(values), values
        return rows, value, {"": value}

    def _lookup(
        self, spec: Mapping, rows: DataFrame, bare: DataFrame
    ) -> tuple[DataFrame, _MemberValue]:
        table = self._tables(spec["lookup"])
        name = f"_value_{next(self._numbers)}"
        own_key, other_key = _build_join_keys(spec["on"], bare, table)
        others, value, _ = self._own(
            spec, _pack_rows(table, spec, other_key), table.columns
        )
        found = others.groupBy(col(_KEY).alias("_on"))
        found = materialize(found.agg(max_by(value.column, value.text()).alias(name)))
        return _left_join_salted(rows, bare, own_key, found), _MemberValue(
            col(name), value.is_text
        )

    def _children(
        self, spec: Mapping, rows: DataFrame, bare: DataFrame
    ) -> tuple[DataFrame, _MemberValue]:
        table = self._tables(spec["children"])
        name = f"_value_{next(self._numbers)}"
        own_key, other_key = _build_join_keys(spec["on"], bare, table)
        # Orphans are found by their keys alone. Being few, they leave the others where they are.
        unknown, crowded = _find_orphan_and_hot_keys(table, other_key, bare, own_key)
        whole = table.select(other_key.alias(_KEY), struct("*").alias(_ROW))
        spread_by = [col(_ROW).cast("string")]
        orphans = salted_join(whole, unknown, [_KEY], "left_semi", spread_by)
        self.rejects.append(
            build_reject_records(orphans.select(f"{_ROW}.*"), lit(NO_PARENT))
        )

        children = repartition_small_input(_pack_rows(table, spec, other_key))
        children = salted_join(children, unknown, [_KEY], "left_anti", spread_by)
        children, value, parts = self._own(spec, children, table.columns)
        order = (parts[part].column for part in as_list(spec.get("order_by")) or parts)
        gather = partial(
            json_lists, parent=col(_KEY), order=struct(*order), text=value.text()
        )
        if crowded is None:
            lists = gather(children, short=True)
        else:
            few = salted_join(children, crowded, [_KEY], "left_anti", spread_by)
            many = salted_join(children, crowded, [_KEY], "left_semi", spread_by)
            lists = gather(few, short=True).union(gather(many))
        lists = lists.select(
            col("parent").alias("_on"), struct("text", "count").alias(name)
        )
        rows = _left_join_salted(rows, bare, own_key, lists)
        gathered = col(name)
        if "count_as" in spec:
            length = coalesce(gathered["count"], lit(0)).cast("int")
            rows = rows.withColumn(spec["count_as"], length)
        return rows, _MemberValue(
            concat_ws("", lit("["), gathered["text"], lit("]")), is_text=True
        )


def _members(spec: Mapping, columns: Sequence[str]) -> dict[str, Mapping]:
    """An object's members in order and spelled out, followed by the `rest` of the columns."""
    declared = spec.get("members", {})
    members = {
        n: {"column": m} if isinstance(m, str) else m for n, m in declared.items()
    }
    if spec.get("rest"):
        used = [
            m["column"] for m in members.values() if "column" in m and "on" not in m
        ]
        gone = {name.lower() for name in [*used, *members, *as_list(spec.get("drop"))]}
        members |= {
            name: {"column": name} for name in columns if name.lower() not in gone
        }
    return members


def _pack_rows(
    table: DataFrame, spec: Mapping, key: Column, more: Sequence[str] = ()
) -> DataFrame:
    """A table as its `_KEY` and, apart from all working columns, the ones that are needed."""

    def needed(spec: Mapping) -> list[str]:
        members = _members(spec, table.columns).values()
        inner = (
            name for m in members for name in (m["on"] if "on" in m else needed(m))
        )
        return [spec["column"]] if "column" in spec else list(inner)

    wanted = {name.lower() for name in [*needed(spec), *more]}
    names = [name for name in table.columns if name.lower() in wanted] or table.columns[
        :1
    ]
    return table.select(key.alias(_KEY), struct(*map(column, names)).alias(_ROW))


def _build_join_keys(
    on: Mapping[str, str], rows: DataFrame, other: DataFrame
) -> tuple[Column, Column]:
    """Structs of one type for both sides. An own key with a null in it joins nothing."""
    own = [col(_ROW)[name].alias(f"part_{n}") for n, name in enumerate(on)]
    theirs = list(map(column, on.values()))
    common = rows.select(*own).union(other.select(*theirs)).schema.toNullable()
    is_whole = reduce(lambda a, b: a & b, (part.isNotNull() for part in own))
    return when(is_whole, struct(*own).cast(common)), struct(*theirs).cast(common)


def _find_orphan_and_hot_keys(
    children: DataFrame, child_key: Column, parents: DataFrame, parent_key: Column
) -> tuple[DataFrame, DataFrame | None]:
    """From one pass: the children's keys that no parent has, and those of long lists, if any."""
    sizes = children.groupBy(child_key.alias(_KEY)).count()
    known = parents.select(parent_key.alias(_KEY), lit(True).alias("known"))
    is_orphan = isnull("known")
    is_long = col("count") > MAX_SHORT_LIST
    unusual = materialize(
        sizes.join(known, _KEY, "left").filter(is_orphan | is_long).drop("count")
    )
    unknown = unusual.filter(is_orphan).select(_KEY)
    crowded = unusual.filter(~is_orphan)
    return unknown, None if crowded.isEmpty() else prepare_join_keys(crowded, [_KEY])


def _left_join_salted(
    rows: DataFrame, bare: DataFrame, key: Column, found: DataFrame
) -> DataFrame:
    keyed = rows.withColumn("_on", key)
    keys = bare.select(key.alias("_on"))
    spread_by = [_KEY, col(_ROW).cast("string")]
    return salted_join(keyed, found, ["_on"], "left", spread_by, keys).drop("_on")


def _build_json_object(values: Mapping[str, _MemberValue]) -> _MemberValue:
    if values and not any(value.is_text for value in values.values()):
        return _MemberValue(
            struct(*(value.column.alias(name) for name, value in values.items()))
        )
    members = (
        concat(lit(f"{to_json_literal(n)}:"), value.text())
        for n, value in values.items()
    )
    return _MemberValue(
        concat(lit("{"), concat_ws(",", *members), lit("}")), is_text=True
    )


def _resolve_member_types(
    spec: Mapping, tables: TableReader, path: str
) -> dict[str, str]:
    """The type in which each member of the body that a mapping refers to is read."""
    types = {}
    for name, member in _members(spec, []).items():
        where, link = _validate_member_spec(member, f"{path}{name}")
        if link:
            other = _table(tables, member[link], where)
            _require_columns(other, member["on"].values(), where)
            wanted = {
                own: other.select(column(c)).dtypes[0][1]
                for own, c in member["on"].items()
            }
        elif "column" in member:
            wanted = {member["column"]: member.get("type", "variant")}
        else:
            wanted = _resolve_member_types(member, tables, f"{path}{name}.")
        for source, data_type in wanted.items():
            if types.setdefault(source, data_type) != data_type:
                raise MappingError(
                    f"{where} reads {source} as {data_type}, not as {types[source]}"
                )
            try:
                convert_variant(lit(None), data_type)
            except (AnalysisException, TypeError):
                raise MappingError(
                    f"{where} cannot read {source} as {data_type}"
                ) from None
    return types


def _validate_members(
    spec: Mapping, rows: DataFrame, tables: TableReader, path: str
) -> None:
    _require_columns(
        rows, as_list(spec.get("drop")), f"The drop of {path[:-1] or 'the mapping'}"
    )
    for name, member in _members({"members": spec.get("members", {})}, []).items():
        (where, link), source = _validate_member_spec(member, f"{path}{name}"), rows
        if link:
            source = _table(tables, member[link], where)
            _require_columns(rows, member["on"], where)
            _require_columns(source, member["on"].values(), where)
        if "count_as" in member and path:
            raise MappingError(
                f"{where} is not at the top level, so it cannot have count_as"
            )
        if "column" in member:
            _require_columns(source, [member["column"]], where)
        if "type" in member:
            try:
                source.select(column(member["column"]).try_cast(member["type"]))
            except AnalysisException:
                raise MappingError(
                    f"{where} cannot be cast to {member['type']}"
                ) from None
        _validate_members(member, source, tables, f"{path}{name}.")
        if unknown := set(as_list(member.get("order_by"))) - set(
            _members(member, source.columns)
        ):
            raise MappingError(
                f"{where} has no member {', '.join(sorted(unknown))} to order by"
            )


def _validate_member_spec(member: object, path: str) -> tuple[str, str | None]:
    """How to name a member in a message, and whether it is a `lookup` or `children`."""
    where = f"The member {path}"
    if not isinstance(member, Mapping):
        raise MappingError(f"{where} must be a name or a table, not {member!r}")
    link = next((name for name in ("lookup", "children") if name in member), None)
    kind = next(
        (name for name in ("constant", "members", "rest") if name in member), "column"
    )
    _require_options(member, where, kind, *filter(None, [link]))
    if link and not (isinstance(member.get("on"), Mapping) and member["on"]):
        raise MappingError(
            f"{where} needs on, to pair its columns with those of {member[link]}"
        )
    return where, link


def _require_options(spec: Mapping, where: str, *kinds: str) -> None:
    if unknown := set(spec).difference(*(_OPTIONS[kind] for kind in kinds)):
        raise MappingError(f"{where} cannot have {', '.join(sorted(unknown))}")
    if kinds[0] not in spec:
        raise MappingError(f"{where} needs a {kinds[0]}")


def _require_columns(rows: DataFrame, names: Sequence[str], where: str) -> None:
    known = {name.lower() for name in rows.columns}
    if unknown := [name for name in names if str(name).lower() not in known]:
        raise MappingError(f"{where} names the unknown column {unknown[0]}")


def _table(tables: TableReader, name: str, where: str) -> DataFrame:
    try:
        return tables(name)
    except LookupError as problem:
        raise MappingError(f"{where} names the unknown table {name}") from problem
