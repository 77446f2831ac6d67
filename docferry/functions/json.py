"""Extract typed values from parsed JSON.

Document bodies are schemaless, so these functions never fail on the data: a missing, null or
mistyped value yields null for that column without affecting the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    create_map,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    VariantType,
)

from docferry.functions import numbers
from docferry.functions.columns import ColumnOrName, column
from docferry.functions.parsing import unescape_string_tokens
from docferry.functions.tokens import STRING_TOKEN

MemberPath = str | Sequence[str]
"""A dotted path such as `"address.city"`, or a sequence of names if a name contains a dot."""

JSON_TYPES = ("object", "array", "string", "number", "boolean")

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def infer_json_type(text: ColumnOrName) -> Column:
    """Infer the type of valid JSON text from its first non-whitespace character."""
    first_char = regexp_extract(column(text), r"\A\s*+(.)", 1)
    map_args = (lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    return coalesce(try_element_at(create_map(*map_args), first_char), lit("number"))


def is_json_type(value: Column, json_type: str) -> Column:
    """Check whether a variant has the given type from `JSON_TYPES`. Numeric strings are strings."""
    if json_type == "number":
        return _try_cast_variant(value, "double").isNotNull() & ~_is_string_or_boolean(
            value
        )
    converters = {"object": members, "array": elements, "string": _variant_to_string}
    return (
        converters[json_type](value)
        if json_type in converters
        else convert_variant(value, json_type)
    ).isNotNull()


def escape_pointer_token(name: Column) -> Column:
    """Escape a member name for use in a JSON Pointer (RFC 6901)."""
    return replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))


def split_member_path(path: MemberPath) -> list[str]:
    return path.split(".") if isinstance(path, str) else list(path)


def get_member(
    value: ColumnOrName, path: MemberPath, data_type: DataType | str = "variant"
) -> Column:
    """Extract a member from a variant as the given type. Names are case-sensitive."""
    current = column(value)
    for name in split_member_path(path):
        # Variant path syntax cannot escape double quotes, so fall back to a map lookup.
        if '"' in name:
            current = try_element_at(members(current), lit(name))
        else:
            current = try_variant_get(current, f'$["{name}"]', "variant")
    return convert_variant(current, data_type)


def convert_variant(value: Column, data_type: DataType | str) -> Column:
    """Convert a variant to the given type, returning null on a type mismatch.

    Numeric types accept JSON numbers and numeric strings. Dates must be `yyyy-MM-dd` strings.
    Arrays and structs are converted recursively.
    """
    if isinstance(data_type, str):
        data_type = DataType.fromDDL(data_type)
    match data_type:
        case VariantType():
            return value
        case StringType():
            return _variant_to_string(value)
        case BooleanType():
            return try_element_at(
                expr("map('true', true, 'false', false)"), to_json(value)
            )
        case IntegralType():
            return numbers.to_integer(_try_cast_variant(value, "string"), data_type)
        case DecimalType():
            return numbers.to_decimal(_try_cast_variant(value, "string"), data_type)
        case DoubleType():
            return numbers.to_double(_try_cast_variant(value, "string"))
        case DateType():
            return regexp_extract(
                _try_cast_variant(value, "string"), _ISO_DATE_PATTERN, 0
            ).try_cast("date")
        case ArrayType(elementType=VariantType()):
            return elements(value)
        case ArrayType(elementType=element_type):
            return transform(
                elements(value), lambda element: convert_variant(element, element_type)
            )
        case StructType():
            fields = [
                get_member(value, [f.name], f.dataType).alias(f.name) for f in data_type
            ]
            return when(members(value).isNotNull(), struct(*fields))
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def members(value: Column) -> Column:
    """Return an object's members as a map of variants, or null if the value is not an object."""
    return _try_cast_variant(value, "map<string,variant>")


def elements(value: Column) -> Column:
    """Return an array's elements as variants, or null if the value is not an array."""
    return _try_cast_variant(value, "array<variant>")


def extract_string_values(text: ColumnOrName) -> Column:
    """Extract and unescape the string values at any depth of valid JSON, excluding member names."""
    name_or_value_pattern = rf"{STRING_TOKEN}\s*+:|({STRING_TOKEN})"
    string_tokens = regexp_extract_all(column(text), lit(name_or_value_pattern), 1)
    return unescape_string_tokens(array_remove(string_tokens, ""))


def _is_string_or_boolean(value: Column) -> Column:
    return _variant_to_string(value).isNotNull() | _try_cast_variant(
        value, "string"
    ).isin("true", "false")


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _variant_to_string(value: Column) -> Column:
    # Every JSON type casts to string, but only strings cast to binary. Inspecting the variant's
    # schema instead would overflow the stack on deeply nested values.
    return _try_cast_variant(value, "binary").cast("string")
