"""Tokenize and traverse valid JSON text without recursion or parser limits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    when,
    zip_with,
)

from docferry.functions.arrays import let, cumulative_aggregate
from docferry.functions.columns import ColumnOrName, column

STRING_BODY = r'(?:[^"\\]++|\\.)*+'
STRING_TOKEN = f'"{STRING_BODY}"'
NUMBER_TOKEN = r"-?+\d[\d.eE+-]*+"

PATH_SEPARATOR = "\n"
"""Precedes each segment of a raw path. Valid JSON strings contain this character only escaped."""


def tokenize_json(text: ColumnOrName) -> Column:
    """Split JSON text into strings, brackets, commas and the character runs between them."""
    return regexp_extract_all(
        column(text), lit(rf'{STRING_TOKEN}|[^"\[\]{{}},]++|.'), 0
    )


def extract_bare_tokens(text: ColumnOrName, commas: bool = True) -> Column:
    """Extract member names (with colons), scalars, brackets and commas, skipping whitespace."""
    return regexp_extract_all(column(text), lit(bare_token_pattern(commas)), 0)


def bare_token_pattern(commas: bool = True) -> str:
    delimiters = r"[\[\]{},]" if commas else r"[\[\]{}]"
    return rf'{STRING_TOKEN}(?:\s*+:)?+|{delimiters}|[^\s"\[\]{{}},]++'


def count_values(text: ColumnOrName) -> Column:
    """Count the JSON values at any depth, including nulls, containers and the root."""
    tokens = extract_bare_tokens(text, commas=False)
    return size(
        F.filter(tokens, lambda token: ~token.endswith(":") & ~token.isin("]", "}"))
    )


def depth_change(token: Column) -> Column:
    """Return 1 for an opening bracket, -1 for a closing bracket, and 0 otherwise."""
    return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def values_with_paths(text: ColumnOrName) -> Column:
    """Return an array with one struct per JSON value, holding its raw `path` and first `token`.

    A raw path has one segment per nesting level: `PATH_SEPARATOR` followed by either `[]`, or a dot
    and the member name with its escapes intact.
    """

    def update_path(path: Column, token: Column) -> Column:
        last_segment_length = length(substring_index(path, PATH_SEPARATOR, -1))
        parent_path = left(path, length(path) - last_segment_length - 1)
        name = regexp_extract(token, f'"({STRING_BODY})"', 1)
        return (
            when(
                token.endswith(":"),
                concat(parent_path, lit(f"{PATH_SEPARATOR}."), name),
            )
            .when(token == "{", concat(path, lit(PATH_SEPARATOR)))
            .when(token == "[", concat(path, lit(f"{PATH_SEPARATOR}[]")))
            .when(token.isin("]", "}"), parent_path)
            .otherwise(path)
        )

    def build_entry(token: Column, path_after_token: Column) -> Column:
        suffix_length = when(token == "{", 1).when(token == "[", 3).otherwise(0)
        path = left(path_after_token, length(path_after_token) - suffix_length)
        entry = struct(path.alias("path"), token.alias("token"))
        return when(~token.endswith(":") & ~token.isin("]", "}"), entry)

    def collect_entries(tokens: Column) -> Column:
        return array_compact(
            zip_with(
                tokens, cumulative_aggregate(tokens, lit(""), update_path), build_entry
            )
        )

    return let(extract_bare_tokens(text, commas=False), collect_entries)
