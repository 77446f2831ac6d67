"""Sketch- and sample-based estimates for sizing a job before it runs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    octet_length,
    percentile_approx,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from docferry.operators.collections import explode_collections
from docferry.plans.windows import row_number, sliced_window

HLL_BITS = 14
"""2**14 registers give a standard error of 0.8% and use at most 16 KB per sketch."""

QUANTILE_ACCURACY = 2_000
"""The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY."""

SAMPLE_PER_RANGE = 3_000
"""Keys sampled per key range, which keeps the standard error of the range size under 2%."""

_MERGE_GROUPS = 64


def approx_distinct_documents(log: DataFrame) -> DataFrame:
    """Return the write count and approximate distinct URI and body counts per collection."""
    content = col("content")
    writes = explode_collections(
        log.filter(~col("deleted")),
        xxhash64("uri").alias("uri"),
        when(content.isNotNull(), xxhash64(content)).alias("body"),
    )
    return writes.groupBy("collection").agg(
        count("*").alias("n_rows"),
        _estimate_distinct_count("uri").alias("approx_uris"),
        _estimate_distinct_count("body").alias("approx_bodies"),
    )


def _estimate_distinct_count(hash_col: str) -> Column:
    # An unmerged sketch's estimate depends on input order. A union with itself keeps only the
    # registers, so the estimate is deterministic for a given set of values.
    sketch = hll_sketch_agg(hash_col, HLL_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_size_quantiles(
    docs: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return `n_docs`, `max_bytes` and size percentiles such as `p90_bytes` per collection."""
    sizes = explode_collections(
        docs, octet_length("content").cast("bigint").alias("bytes")
    )
    quantiles = percentile_approx(
        "bytes", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return sizes.groupBy("collection").agg(
        count("*").alias("n_docs"),
        F.max("bytes").alias("max_bytes"),
        *(
            quantiles[i].alias(f"p{percentile}_bytes")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approx_hot_uris(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every URI with at least `min_share` of the changes, and none below half that share.

    Each task shuffles one frequent-items sketch instead of its keys. The error in `approx_rows` is
    less than `min_share * total_rows / 4`.
    """
    # The sketch's error is at most 3.5 * total_rows / max_items_tracked.
    max_items_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = log.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("part")
    ).agg(
        count("*").alias("n_rows"),
        expr(f"approx_top_k_accumulate(uri, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that an empty log yields no rows; Spark cannot build a sketch for it.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(
        top_items.alias("uri", "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))


def approx_uri_ranges(docs: DataFrame, n_ranges: int = 16) -> DataFrame:
    """Split the keys into contiguous, non-empty ranges of similar size, with exact `n_docs`.

    Range boundaries are quantiles of a sample of the keys. Small tables are used in full.
    """
    uris = docs.select("uri")
    fraction = min(1.0, SAMPLE_PER_RANGE * n_ranges / max(1, uris.count()))
    ranked_sample = sliced_window(
        uris.sample(fraction, seed=0), [], ["uri"], place=row_number()
    )
    n_sampled = ranked_sample.count()
    start_ranks = {n_sampled * i // n_ranges + 1 for i in range(1, n_ranges)} - {1}
    bounds = [
        row["uri"]
        for row in ranked_sample.filter(col("place").isin(list(start_ranks))).collect()
    ]

    lower_bounds = F.filter(
        lit(bounds).cast("array<string>"), lambda bound: bound <= col("uri")
    )
    return uris.groupBy((size(lower_bounds) + 1).alias("range_no")).agg(
        F.min("uri").alias("first_uri"),
        F.max("uri").alias("last_uri"),
        count("*").alias("n_docs"),
    )
