"""Strict JSON parsing: input is valid only if it is exactly one complete RFC 8259 value.

Spark's parsers stop after the first value and ignore trailing content, so they accept `{} junk`.
To detect this, the text is parsed as an array element next to a sentinel. The sentinel is a hash of
the text, which the text cannot contain, so it is found at the expected position only if the text is
exactly one value.

There is no limit on depth or length. The rare input that Spark variants cannot represent directly
is rewritten first, and `is_exact` reports whether that changed any value. A value
containing an object with duplicate member names cannot be read.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    try_variant_get,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from docferry.functions.arrays import build_sql_column
from docferry.functions.columns import ColumnOrName, column
from docferry.functions.respelling import (
    CHECKED_JSON_OPTIONS,
    SENTINEL,
    STRICT_JSON_OPTIONS,
    is_exact_sql,
    is_value_sql,
    respelled_sql,
)

_WORD_LITERAL_PATTERN = re.compile(r'\w*|"\w*"')


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the text is valid JSON without materializing its values. Never returns null."""
    text = column(text)
    is_object = text.startswith("{") & _extract_members(text, text, []).isNotNull()
    return coalesce(is_object, lit(False)) | build_sql_column(text, is_value_sql)


def parse_json(text: ColumnOrName) -> Column:
    """Parse JSON text into a variant, returning null if it is invalid."""
    text = column(text)
    sentinel = xxhash64(text)
    body = build_sql_column(text, respelled_sql)
    wrapped_json = concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    return _keep_if(
        from_json(wrapped_json, "array<variant>", STRICT_JSON_OPTIONS),
        lambda pair: try_variant_get(get(pair, 1), "$", "bigint") == sentinel,
    )[0]


def is_exact(text: ColumnOrName) -> Column:
    """Check whether `parse_json` represents valid JSON text without loss.

    Parsing is lossy for nesting deeper than 500 levels, names over 50,000 bytes, unpaired
    surrogates, and numbers that fit neither a 38-digit decimal nor a double.
    """
    return build_sql_column(text, is_exact_sql)


def parse_members(
    text: ColumnOrName, names: Sequence[str], exact_numbers: bool = True
) -> Column:
    """Parse the named top-level members as variants `m0`, `m1`, etc.; null if not a valid object.

    Other members are validated but not materialized. `exact_numbers` costs an extra scan of the
    text; without it, numbers with an exponent or more than 38 digits are stored as doubles.
    """
    body = build_sql_column(text, partial(respelled_sql, exact_numbers=exact_numbers))
    return _extract_members(column(text), body, names)


def unescape_string_tokens(string_tokens: Column) -> Column:
    """Decode an array of JSON string tokens into plain strings."""
    json_array = concat(lit("["), array_join(string_tokens, ","), lit("]"))
    return from_json(json_array, "array<string>", STRICT_JSON_OPTIONS)


def may_contain_literals(text: ColumnOrName, literals: Sequence[str]) -> Column:
    """Prefilter cheaply to avoid parsing most bodies: false only if none of the literals occurs.

    Text also passes if it has an escape sequence that could encode part of a literal. For word
    characters, only `\\u` can.
    """
    escape_prefix = (
        "\\u"
        if all(_WORD_LITERAL_PATTERN.fullmatch(literal) for literal in literals)
        else "\\"
    )
    return reduce(
        or_, (column(text).contains(literal) for literal in [*literals, escape_prefix])
    )


def may_have_member(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Prefilter by member name: false only if no member at any depth has one of the names."""
    return may_contain_literals(text, [f'"{name}"' for name in names])


def _extract_members(text: Column, body: Column, names: Sequence[str]) -> Column:
    sentinel = xxhash64(text)
    sentinel_name = SENTINEL + "_" * max(map(len, names), default=0)
    sentinel_json = concat(
        lit(f'{{"{sentinel_name}":'), sentinel.cast("string"), lit("}")
    )
    wrapped_json = concat(
        lit('{"v":['), sentinel_json, lit(","), body, lit(","), sentinel_json, lit("]}")
    )

    # Spark keeps parsing after an error in a member. Only a struct has a corrupt record column.
    def build_schema(member_names: Sequence[str]) -> StructType:
        fields = [StructField(name, VariantType()) for name in member_names]
        element_schema = StructType(fields).add(sentinel_name, StringType())
        return (
            StructType().add("v", ArrayType(element_schema)).add("error", StringType())
        )

    def is_well_formed(parsed: Column) -> Column:
        first_matches, last_matches = (
            get(parsed["v"][sentinel_name], i) == sentinel.cast("string")
            for i in (0, 2)
        )
        return parsed["error"].isNull() & first_matches & last_matches

    # Rename fields by position, since Spark would conflate names that differ only in case.
    positional_schema = build_schema([f"m{n}" for n in range(len(names))])
    return _keep_if(
        from_json(wrapped_json, build_schema(names), CHECKED_JSON_OPTIONS).cast(
            positional_schema
        ),
        is_well_formed,
    )["v"][1]


def _keep_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if it satisfies `predicate`, else null. Unlike `when`, evaluates it once."""
    return get(F.filter(array(value), predicate), 0)
