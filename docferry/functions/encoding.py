"""Serialize rows to JSON document bodies and deserialize them."""

import json
from collections.abc import Iterable
from datetime import date, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    from_json,
    lit,
    regexp_extract,
    replace,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from docferry.functions.columns import ColumnOrName, column

# By default, Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_as_text(field: StructField) -> Column:
    """Encode a column as a string: base64 for binary, JSON for nested types. Preserves nulls."""
    value = column(field.name)
    match field.dataType:
        case BinaryType():
            return replace(base64(value), lit("\r\n"))
        case ArrayType() | MapType() | StructType() | VariantType():
            return to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.cast("string")


def flat_text(field: StructField) -> Column:
    """Encode a column as a string for a flat document, replacing null with the empty string."""
    return coalesce(encode_as_text(field), lit("")).alias(field.name)


def to_flat_json(fields: Iterable[StructField]) -> Column:
    """Serialize the fields, in order, to a compact JSON object whose values are all strings."""
    return to_json(struct(*map(flat_text, fields)))


def to_typed_json(columns: Iterable[ColumnOrName]) -> Column:
    """Serialize columns to a compact JSON object, preserving numbers, booleans, nulls and nesting."""
    return to_json(struct(*map(column, columns)), LOSSLESS_JSON_OPTIONS)


def to_json_value(value: Column) -> Column:
    """Serialize a single value as `to_typed_json` would. Null becomes the string `null`."""
    return regexp_extract(
        to_json(array(value), LOSSLESS_JSON_OPTIONS), r"(?s)\[(.*)\]", 1
    )


def to_json_literal(value: object) -> str:
    """Serialize a constant to compact JSON. Dates and times, valid in settings, use ISO 8601."""

    def to_iso_string(obj: object) -> str:
        if not isinstance(obj, date | time):
            raise TypeError(f"{obj!r} is no JSON value")
        return obj.isoformat()

    compact_options = {"separators": (",", ":"), "ensure_ascii": False}
    return json.dumps(value, allow_nan=False, default=to_iso_string, **compact_options)


def from_typed_json(text: ColumnOrName, schema: StructType | str) -> Column:
    """Parse the output of `to_typed_json` into a struct. A schema mismatch fails the job."""
    return from_json(
        column(text), schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )
