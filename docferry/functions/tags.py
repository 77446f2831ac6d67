"""Column expressions for a document's array of collection tags.

Tags are matched exactly. The array may be null or contain duplicates or nulls; none of these affect
collection membership.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    lit,
    sort_array,
)

from docferry.functions.columns import ColumnOrName, column

Tag = str | Column
"""A literal collection name, or a column expression that yields one per row."""

Tags = Tag | Iterable[Tag] | None


def has_tag(tag: str, tags: ColumnOrName = "collections") -> Column:
    """Check whether the array contains the tag. Never returns null, so it is safe to negate."""
    return coalesce(array_contains(column(tags), tag), lit(False))


def distinct_tags(tags: ColumnOrName = "collections") -> Column:
    """Return the distinct non-null tags sorted by code point, or an empty array for null input."""
    non_null_tags = array_except(column(tags), _to_string_array(None))
    return sort_array(coalesce(non_null_tags, _to_string_array()))


def format_tags(tags: ColumnOrName = "collections") -> Column:
    """Format the distinct tags as a comma-separated string for flat reports."""
    return array_join(distinct_tags(tags), ",")


def to_tag_array(tags: Tags) -> Column:
    """Build an array of distinct tags, dropping null and empty names."""
    if tags is None or isinstance(tags, str | Column):
        tags = [tags]
    return array_except(_to_string_array(*tags), _to_string_array(None, ""))


def _to_string_array(*values: Tag | None) -> Column:
    return array(*(lit(value).cast("string") for value in values)).cast("array<string>")
