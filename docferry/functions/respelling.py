"""Rewrite the rare JSON text that Spark variants cannot represent directly.

These expressions are part of every member read, although very few rows need them. They are built as
SQL strings, which take one JVM call where the Column API would take hundreds. Each function takes
and returns a SQL expression string.
"""

from docferry.functions.arrays import let_sql
from docferry.functions.numbers import (
    MAX_DECIMAL_PRECISION,
    canonical_sql,
    plain_decimal_sql,
)
from docferry.functions.tokens import STRING_TOKEN, bare_token_pattern

MAX_VARIANT_DEPTH = 500
"""Containers nested deeper than this are stored in the variant as JSON strings. Spark uses about a
kilobyte of stack per level, so a single deeper variant could crash every executor that reads it."""

MAX_VARIANT_NAME_CHARS = 50_000
"""Spark's parser rejects longer member names, so the variant stores their SHA-256 hash instead."""

SENTINEL = "docferry_seal"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
CHECKED_JSON_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}

# Patterns for a number that a variant would store as a double, the next member name after the
# previous match, and an unpaired surrogate.
_INEXACT_NUMBER_PATTERN = rf"-?+\d(?:[\d.]{{{MAX_DECIMAL_PRECISION}}}|[\d.]*+[eE])"
_NEXT_NAME_PATTERN = rf'\G((?:[^"]++|{STRING_TOKEN}(?!\s*+:))*+)({STRING_TOKEN})\s*+:'
_LONE_SURROGATE_PATTERN = r"(?i)\\ud[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..)\\ud[c-f]"
_BLOCK_SIZE = 256


def is_value_sql(text: str) -> str:
    """Validate JSON text: only a single value parses both as a member value and as array contents."""
    # Validate long names as string values, which are not subject to the parser's length limit.
    body = f"""if(octet_length({text}) > {MAX_VARIANT_NAME_CHARS},
        regexp_replace({text}, r'{_NEXT_NAME_PATTERN}', '$1"":$2,"":'), {text})"""
    sentinel = f"string(xxhash64({text}))"
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in CHECKED_JSON_OPTIONS.items()
    )
    parsed = f"""from_json(concat('{{"a":', {body}, ',"b":[', {body}, '],"{SENTINEL}":', {sentinel}, '}}'),
        '{SENTINEL} string, error string', map({options}))"""
    is_well_formed = let_sql(
        "found", parsed, f"found.error IS NULL AND found.{SENTINEL} <=> {sentinel}"
    )
    return f"({text} IS NOT NULL AND {is_well_formed})"


def respelled_sql(text: str, exact_numbers: bool = True) -> str:
    """Rewrite JSON that exceeds variant depth, length or precision limits; leave other text as is.

    Containers deeper than `MAX_VARIANT_DEPTH` become strings and oversized names are hashed. Numbers
    with an exponent or many digits become short doubles or, with `exact_numbers`, decimals if they
    fit.
    """
    return f"""CASE WHEN NOT {_needs_rewrite_sql(text, exact_numbers)} THEN {text}
        WHEN {is_value_sql(text)} THEN {_rewrite_tokens_sql(text, exact_numbers)} END"""


def is_exact_sql(text: str) -> str:
    """Check whether converting valid JSON text to a variant preserves every name and value."""

    def canonical_tokens_sql(source: str) -> str:
        canonical_token = (
            rf"if(token RLIKE r'\A[-\d]', {canonical_sql('token')}, token)"
        )
        return f"transform({_tokenize_sql(source)}, token -> {canonical_token})"

    has_lone_surrogate = rf"contains({text}, r'\u') AND replace({text}, r'\\', '_') RLIKE r'{_LONE_SURROGATE_PATTERN}'"
    tokens_match = f"{canonical_tokens_sql(text)} = {canonical_tokens_sql(_rewrite_tokens_sql(text, True))}"
    return f"(NOT ({has_lone_surrogate}) AND (NOT {_needs_rewrite_sql(text, True)} OR {tokens_match}))"


def _needs_rewrite_sql(text: str, exact_numbers: bool) -> str:
    # Add enough nesting that the default depth limit of Spark's parser enforces MAX_VARIANT_DEPTH.
    padding_depth = 1_000 - MAX_VARIANT_DEPTH
    probe = f"json_array_length(concat(repeat('[', {padding_depth}), {text}, repeat(']', {padding_depth})))"
    n_bytes = f"octet_length({text})"
    n_brackets = f"{n_bytes} - octet_length(replace(replace({text}, '{{'), '['))"
    may_exceed_depth = (
        f"{n_bytes} > {2 * MAX_VARIANT_DEPTH} AND {n_brackets} > {MAX_VARIANT_DEPTH}"
    )
    exceeds_limits = f"({n_bytes} > {MAX_VARIANT_NAME_CHARS} OR {may_exceed_depth}) AND {probe} IS NULL"
    has_inexact_number = (
        rf"concat('[', {text}) RLIKE r'[:,\[]\s*+{_INEXACT_NUMBER_PATTERN}'"
    )
    return (
        f"({exceeds_limits} OR {has_inexact_number})"
        if exact_numbers
        else f"({exceeds_limits})"
    )


def _rewrite_tokens_sql(text: str, exact_numbers: bool) -> str:
    # Clamp underflowing numbers to the smallest nonzero double, so a fraction never becomes 0.
    number = r"""if(double(token) = 0 AND token RLIKE r'\A[-0.]*+[1-9]',
        concat(regexp_extract(token, '-?', 0), '4.9e-324'),
        replace(string(double(token)), 'Infinity', '1e999'))"""
    if exact_numbers:
        decimal = f"if(abs(double(token)) >= 1e-18, {plain_decimal_sql('token')}, NULL)"
        number = f"coalesce({decimal}, {number})"
    rewritten_token = rf"""CASE
        WHEN depth = {MAX_VARIANT_DEPTH} AND token IN ('[', '{{') THEN concat('"', token)
        WHEN depth = {MAX_VARIANT_DEPTH + 1} AND token IN (']', '}}') THEN concat(token, '"')
        WHEN depth > {MAX_VARIANT_DEPTH}
            THEN regexp_replace(regexp_replace(token, r'"\s++:\z', '":'), r'["\\]', r'\\$0')
        WHEN endswith(token, ':') AND octet_length(token) > {MAX_VARIANT_NAME_CHARS}
            THEN concat('"', sha2(token, 256), '":')
        WHEN token RLIKE r'\A{_INEXACT_NUMBER_PATTERN}' THEN {number}
        ELSE token END"""
    rewritten_json = f"array_join(zip_with(found, {_token_depths_sql('found')}, (token, depth) -> {rewritten_token}), '')"
    return let_sql("found", _tokenize_sql(text), rewritten_json)


def _token_depths_sql(tokens: str) -> str:
    """Compute the nesting depth before each token, in blocks because appending copies the array."""
    depth_delta = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    block_depths = f"""aggregate(slice({tokens}, start, {_BLOCK_SIZE}), slice(element_at(done, -1), -1, 1),
        (depths, token) -> array_append(depths, element_at(depths, -1) + {depth_delta}))"""
    return f"""flatten(aggregate(sequence(1, size({tokens}), {_BLOCK_SIZE}), array(array(0)),
        (done, start) -> array_append(done, slice({block_depths}, 2, {_BLOCK_SIZE}))))"""


def _tokenize_sql(text: str) -> str:
    return f"regexp_extract_all({text}, r'{bare_token_pattern()}', 0)"
