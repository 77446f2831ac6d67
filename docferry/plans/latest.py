"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from docferry.functions.columns import column


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, breaking ties by other columns; nulls rank lowest.

    Uses an aggregate instead of a window, so each task reduces a hot key to one row before the
    shuffle. All columns of that row are shuffled, so select only the ones you need first.
    """
    sort_columns = dict.fromkeys(
        name for name in [*order, *df.columns] if name not in keys
    )
    latest_df = df.groupBy(*map(column, keys)).agg(
        F.max(struct(*map(column, sort_columns))).alias("_winner")
    )
    return latest_df.select(*map(column, keys), "_winner.*").select(
        *map(column, df.columns)
    )
