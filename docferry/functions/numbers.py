"""Strict string-to-number conversion.

A string is numeric if, ignoring padding, it consists of any number of ASCII digits with an optional
sign, decimal point and exponent. Spark's built-in casts also accept `NaN`, `1d` or `0x1p3`.
Non-numeric strings and values that overflow the target type become null and never fail the job.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DecimalType

from docferry.functions.arrays import build_sql_column

SPACES_PATTERN = " *+"
WHITESPACE_PATTERN = r"\s*+"
MAX_DECIMAL_PRECISION = 38

_NUMBER_PATTERN = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"
_SHORT_NUMBER_PATTERN = r"\A *+[+-]?+(?=\.?\d)\d{0,38}+(?:\.\d{0,38}+)?+ *+\z"

# SQL for a number's components, its count of integer digits, and a truncated scientific notation
# that rounds to the same value as the original for every decimal type.
_NUMBER_PARTS_SQL = r"""text -> named_struct(
    'sign', regexp_extract(text, r'\A *+(-?)', 1),
    'digits', ltrim('0', replace(regexp_extract(text, r'[\d.]++', 0), '.')),
    'places', length(regexp_extract(text, r'\.(\d*+)', 1)),
    'exponent', double(concat(regexp_extract(text, r'[eE]([+-]?+\d++)', 1), '.0')))"""
_INTEGER_DIGITS_SQL = """if(part.digits = '', 0,
    int(greatest(-99, least(99, part.exponent + length(part.digits) - part.places))))"""
_SCIENTIFIC_NOTATION_SQL = f"concat(part.sign, '0.', left(part.digits, {MAX_DECIMAL_PRECISION + 1}), '0e', {_INTEGER_DIGITS_SQL})"

# Reduce the digits to the maximum decimal precision, then format them without an exponent.
_PLAIN_DECIMAL_STEPS = (
    _NUMBER_PARTS_SQL,
    f"""part -> named_struct(
        'sign', part.sign, 'digits', rtrim('0', part.digits), 'whole', {_INTEGER_DIGITS_SQL})""",
    """part -> named_struct(
        'sign', part.sign,
        'digits', concat(repeat('0', -part.whole), part.digits),
        'whole', greatest(part.whole, 0))""",
    f"""part -> named_struct(
        'sign', part.sign,
        'digits', if(length(part.digits) <= {MAX_DECIMAL_PRECISION}, part.digits, concat(
            left(part.digits, {MAX_DECIMAL_PRECISION - 1}),
            translate(substr(part.digits, {MAX_DECIMAL_PRECISION}, 1), '02468', '13579'))),
        'whole', part.whole)""",
    f"""part -> if(part.whole > {MAX_DECIMAL_PRECISION}, NULL, concat(
        part.sign,
        if(part.whole > 0, rpad(part.digits, part.whole, '0'), '0'),
        rtrim('.', concat('.', substr(part.digits, part.whole + 1)))))""",
)

# An exponent longer than 30 digits is kept as is, with the decimal point shift appended separately.
_CANONICAL_STEPS = (
    r"""text -> named_struct(
        'sign', if(startswith(text, '-'), '-', ''),
        'digits', ltrim('0', replace(regexp_extract(text, r'[\d.]++', 0), '.')),
        'places', length(regexp_extract(text, r'\.(\d*+)', 1)),
        'exponent', regexp_replace(
            regexp_extract(text, r'[eE]\+?(-?\d++)', 1), r'\A(-?)0*+', '$10'))""",
    """part -> if(part.digits = '', '0', concat(
        part.sign, rtrim('0', part.digits), 'e',
        if(length(part.exponent) > 30, concat(part.exponent, 'e'), ''),
        cast(if(length(part.exponent) > 30, '0', part.exponent) AS decimal(31, 0))
            + (length(part.digits) - length(rtrim('0', part.digits)) - part.places)))""",
)


def to_double(text: Column, padding: str = SPACES_PATTERN) -> Column:
    """Parse a numeric string as the nearest double."""
    return when(
        _is_numeric_string(text, padding), finite_or_null(text.try_cast("double"))
    )


def to_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a numeric string as a decimal, rounding half away from zero to the type's scale."""
    return _cast_number(
        text, data_type.simpleString(), _SHORT_NUMBER_PATTERN, _SCIENTIFIC_NOTATION_SQL
    )


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integral value such as `3`, `3.0` or `3e2`. Fractions such as `3.5` become null."""
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    rounded_sql = (
        f"try_cast({_SCIENTIFIC_NOTATION_SQL} AS decimal({MAX_DECIMAL_PRECISION}, 0))"
    )
    integer_or_null_sql = f"if(length(rtrim('0', part.digits)) <= {_INTEGER_DIGITS_SQL}, {rounded_sql}, NULL)"
    return _cast_number(text, type_name, r"\A-?+\d++\z", integer_or_null_sql)


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN doubles with null."""
    return when(F.abs(number) < math.inf, number)


def plain_decimal_sql(number: str) -> str:
    """Return SQL that formats a number in at most 38 digits with no exponent, or null from 1e38 up.

    Excess digits are dropped using round-to-odd. This avoids double-rounding errors when rounding
    to fewer places later, and ensures a fraction never becomes an integer. It runs in linear time,
    whereas the JVM would take minutes on a million digits or a very large exponent.
    """
    return _chain_transforms_sql(number, _PLAIN_DECIMAL_STEPS)


def canonical_sql(number: str) -> str:
    """Return SQL that canonicalizes a JSON number: `1.50` and `0.15E1` both become `15e-1`."""
    return _chain_transforms_sql(number, _CANONICAL_STEPS)


def _chain_transforms_sql(value: str, steps: Sequence[str]) -> str:
    result = f"array({value})"
    for step in steps:
        result = f"transform({result}, {step})"
    return f"{result}[0]"


def _cast_number(
    text: Column, type_name: str, fast_path_pattern: str, from_parts_sql: str
) -> Column:
    """Cast text matching `fast_path_pattern` directly, and other numbers via `_NUMBER_PARTS_SQL`."""

    def build_sql(number: str) -> str:
        fallback_sql = _chain_transforms_sql(
            number, [_NUMBER_PARTS_SQL, f"part -> {from_parts_sql}"]
        )
        return rf"""CASE WHEN {number} RLIKE r'{fast_path_pattern}' THEN try_cast({number} AS {type_name})
            WHEN {number} RLIKE r'\A{SPACES_PATTERN}{_NUMBER_PATTERN}{SPACES_PATTERN}\z'
            THEN try_cast({fallback_sql} AS {type_name}) END"""

    return build_sql_column(text, build_sql)


def _is_numeric_string(text: Column, padding: str = SPACES_PATTERN) -> Column:
    return text.rlike(rf"\A{padding}{_NUMBER_PATTERN}{padding}\z")
