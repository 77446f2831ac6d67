"""Joins that stay balanced under hot keys and avoid shuffling document bodies."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docferry.functions.columns import ColumnOrName, column
from docferry.plans.scratch import materialize
from docferry.plans.sizes import fits_broadcast, shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 256
SALT_BUCKETS_PER_PARTITION = 4


def prepare_join_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct join keys, for filtering a much larger table with a semi or anti join.

    Unless they are already known to fit in a broadcast, the keys are materialized so that Spark
    knows their size when planning the join. It can then broadcast a small key set without shuffling
    the large table, and shuffle both sides only for a large key set.
    """
    keys_df = df.select(*map(column, on)).distinct()
    return keys_df if fits_broadcast(keys_df) else materialize(keys_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: Sequence[ColumnOrName],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, with a `lookup_df` that has few rows per key.

    The rows of each hot key are distributed across tasks by a hash of `salt_by`, which should
    distinguish them, and only the lookup rows of hot keys are replicated. The salt is
    deterministic, so task retries are safe. Detecting hot keys costs an extra scan of `df`, or of
    `sample_from`, which can be set to a cheaper source with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as {how!r} would"
        )
    key_hash = xxhash64(*map(column, on))
    hot_keys = (
        {}
        if fits_broadcast(lookup_df)
        else _estimate_salt_buckets(sample_from or df, key_hash)
    )
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    bucket_map = expr(
        "map(" + ", ".join(f"{hashed}L, {n}" for hashed, n in hot_keys.items()) + ")"
    )
    n_buckets = when(
        key_hash.isin(*hot_keys), element_at(bucket_map, key_hash)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(*map(column, salt_by)), n_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _estimate_salt_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the salt buckets each hot key needs to limit a bucket to a fraction of a partition.

    Sampling affects only the partitioning, never the result. A key outside the top `MAX_HOT_KEYS`
    holds under 0.4% of the rows and is left to Spark's adaptive skew handling.
    """
    top_keys = (
        df.select(key_hash.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .filter(col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    counts = {row["key"]: row["count"] for row in top_keys}
    bucket_size = counts.pop(None, 0) / (
        shuffle_partitions(df) * SALT_BUCKETS_PER_PARTITION
    )
    return {
        hashed: math.ceil(n / bucket_size)
        for hashed, n in counts.items()
        if n > bucket_size
    }
