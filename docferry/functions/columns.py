"""Helpers for referencing columns by their literal names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Reference a column by exact name, escaping dots and backticks. A Column is returned as is."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def digest(text: ColumnOrName) -> Column:
    """Hash text with SHA-256 so bodies can be compared without shuffling them. Preserves nulls."""
    return unhex(sha2(column(text), 256))


def as_list(names: str | Iterable[str] | None) -> list[str]:
    """Normalize a single name, an iterable of names or None to a list."""
    return [names] if isinstance(names, str) else list(names or ())
