"""Rebalance shards with the fewest possible moves, including after shards are added or removed.

Shard sizes alone determine each shard's surplus or deficit. Documents to move are numbered
consecutively, and each shard with a deficit is assigned a range of those numbers. Only the keys of
shards with a surplus are shuffled. The broadcast tables have at most two rows per shard.
"""

from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, call_function, col, lit, md5

from docferry.operators.batches import PLACEMENT_COLUMNS
from docferry.operators.placement import MAX_SHARDS, Shard
from docferry.plans.literals import create_literal_df
from docferry.plans.scratch import materialize
from docferry.plans.windows import row_number, sliced_window


def plan_moves(docs: DataFrame, shards: Iterable[Shard]) -> DataFrame:
    """Return the `uri` and target `host` and `shard` of each document that must move.

    After the moves, the given shards hold all documents and their sizes differ by at most one.
    Documents that are unassigned or on any other shard always move. Documents on an overloaded
    shard are selected by URI hash, so collections are sampled proportionally and the plan is
    deterministic.
    """
    if not 0 < len(shards := set(shards)) <= MAX_SHARDS:
        raise ValueError(
            f"There must be from 1 to {MAX_SHARDS} shards, not {len(shards)}"
        )
    sizes = _sizes(docs)
    quotas = _compute_shard_quotas(sizes, shards)
    deltas = {
        shard: sizes.get(shard, 0) - quotas.get(shard, 0) for shard in {*sizes, *shards}
    }
    surplus = {shard: n for shard, n in deltas.items() if n > 0}
    if not surplus:
        return docs.select("uri", *PLACEMENT_COLUMNS).limit(0)
    return _assign_target_shards(
        _select_documents_to_move(docs, surplus),
        {shard: -n for shard, n in deltas.items() if n < 0},
    )


def _sizes(docs: DataFrame) -> dict[Shard, int]:
    placement_cols = (col(name).cast("string") for name in PLACEMENT_COLUMNS)
    shard_counts = docs.groupBy(*placement_cols).count().take(MAX_SHARDS + 1)
    if len(shard_counts) > MAX_SHARDS:
        raise ValueError(f"The documents name more than {MAX_SHARDS} shards")
    return {(host, shard): size for host, shard, size in shard_counts}


def _compute_shard_quotas(
    sizes: Mapping[Shard, int], shards: set[Shard]
) -> dict[Shard, int]:
    """Split documents evenly, assigning the remainder to the largest shards to minimize moves."""
    base_quota, remainder = divmod(sum(sizes.values()), len(shards))
    largest_first = sorted(shards, key=lambda shard: (-sizes.get(shard, 0), shard))
    return {
        shard: base_quota + (rank < remainder)
        for rank, shard in enumerate(largest_first)
    }


def _compute_shard_ranges(
    lengths: Mapping[Shard, int],
) -> list[tuple[str, str, int, int]]:
    """Return consecutive (host, shard, start, end) ranges, sorted by name with nulls first."""
    shards = sorted(
        lengths, key=lambda shard: [(name is not None, name) for name in shard]
    )
    end_offsets = accumulate(lengths[shard] for shard in shards)
    return [
        (*shard, end - lengths[shard], end) for shard, end in zip(shards, end_offsets)
    ]


def _select_documents_to_move(
    docs: DataFrame, surplus: Mapping[Shard, int]
) -> DataFrame:
    """Return the `uri` and zero-based sequence `number` of each document to move."""
    schema = "from_host string, from_shard string, start bigint, end bigint"
    source_shards = broadcast(
        create_literal_df(docs.sparkSession, _compute_shard_ranges(surplus), schema)
    )
    join_condition = [
        col(name).cast("string").eqNullSafe(col(f"from_{name}"))
        for name in PLACEMENT_COLUMNS
    ]
    keys_df = (
        docs.select("uri", *PLACEMENT_COLUMNS)
        .join(source_shards, join_condition)
        .select("uri", "start", "end")
    )
    hashed_df = materialize(keys_df).withColumn("lot", md5("uri"))
    ranked_df = sliced_window(hashed_df, ["start"], ["lot", "uri"], rank=row_number())
    numbered_df = ranked_df.withColumn("number", col("start") + col("rank") - 1)
    return numbered_df.filter(col("number") < col("end")).select("uri", "number")


def _assign_target_shards(
    moves_df: DataFrame, deficit: Mapping[Shard, int]
) -> DataFrame:
    """Match each number to a shard's range with an equi-join on bins of the mean range length."""
    bin_size = sum(deficit.values()) // len(deficit) + 1
    binned_ranges = [
        (host, shard, start, end, bin_id)
        for host, shard, start, end in _compute_shard_ranges(deficit)
        for bin_id in range(start // bin_size, (end - 1) // bin_size + 1)
    ]
    schema = "host string, shard string, start bigint, end bigint, block bigint"
    target_shards = broadcast(
        create_literal_df(moves_df.sparkSession, binned_ranges, schema)
    )
    number = col("number")
    in_bin = col("block") == call_function("div", number, lit(bin_size))
    in_range = (number >= col("start")) & (number < col("end"))
    return moves_df.join(target_shards, in_bin & in_range).select(
        "uri", *PLACEMENT_COLUMNS
    )
