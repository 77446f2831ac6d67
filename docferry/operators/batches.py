"""Split a sharded document table into export batches and order them for load balancing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
)

from docferry.functions.columns import column
from docferry.plans.scratch import materialize
from docferry.plans.sizes import fits_broadcast
from docferry.plans.windows import row_number, sliced_window, whole_window

BATCH_SIZE = 20_000
"""Default maximum number of documents per export batch."""

PLACEMENT_COLUMNS = ("host", "shard")


def add_uri_row_numbers(
    docs: DataFrame, group_by: Sequence[str] = PLACEMENT_COLUMNS
) -> DataFrame:
    """Return each URI, its group and its row number (`place`) by URI. Groups may be any size."""
    keys_df = docs.select("uri", *map(column, group_by))
    return sliced_window(keys_df, group_by, ["uri"], place=row_number())


def cut_batches(numbered_df: DataFrame, size: int | Column) -> DataFrame:
    """Replace the row number `place` with 1-based `batch_no` and `batch_offset` columns."""
    if isinstance(size, int) and size < 1:
        raise ValueError(f"The batch size must be positive, not {size}")
    row_index = col("place") - 1
    return numbered_df.withColumns(
        {
            "batch_no": (call_function("div", row_index, lit(size)) + 1).cast("int"),
            "batch_offset": (row_index % size + 1).cast("int"),
        }
    ).drop("place")


def assign_batches(
    docs: DataFrame, group_by: Sequence[str] = PLACEMENT_COLUMNS, size: int = BATCH_SIZE
) -> DataFrame:
    """Split each group's sorted URIs into batches. Only a group's last batch may be partial."""
    return cut_batches(add_uri_row_numbers(docs, group_by), size)


def batch_manifest(
    batched_df: DataFrame, group_by: Sequence[str] = PLACEMENT_COLUMNS
) -> DataFrame:
    """Return one row per batch with its document count and URI range."""
    return batched_df.groupBy(*map(column, group_by), "batch_no").agg(
        count("*").alias("n_docs"),
        F.min("uri").alias("first_uri"),
        F.max("uri").alias("last_uri"),
    )


def interleave_batches(
    manifest: DataFrame,
    outer_col: str = "host",
    inner_col: str = "shard",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `batch_position`, an ordering that spreads consecutive batches across hosts.

    The order is round-robin over hosts, then over each host's shards, skipping exhausted ones. Each
    `within` group is ordered independently. A manifest small enough to broadcast takes one pass.
    """
    materialized_df = materialize(manifest)
    apply_window = whole_window if fits_broadcast(materialized_df) else sliced_window
    rounds_df = apply_window(
        materialized_df,
        [*within, outer_col],
        ["batch_no", inner_col],
        _turn=row_number(),
    )
    ordered_df = apply_window(
        rounds_df, within, ["_turn", outer_col], batch_position=row_number()
    )
    return ordered_df.drop("_turn")


def fetch_batches(batched_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join batched URIs to their documents, failing the job if any document is missing.

    All columns of `docs` may be shuffled, so project the bodies down to what you need first.
    """
    missing_error = raise_error(
        concat(lit("A listed document cannot be fetched: "), col("uri"))
    )
    joined_df = batched_df.join(docs.withColumn("_found", lit(True)), "uri", "left")
    return joined_df.filter(coalesce("_found", missing_error.cast("boolean"))).drop(
        "_found"
    )
