"""Balanced sharding using consistent hashing with bounded loads."""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from docferry.llm.rows import (
    LOCATOR,
    ensure_materialized,
    content_hash,
    count_at_most,
    field,
    pack_with_locator,
    unpack_rows,
)
from docferry.plans.literals import create_literal_df
from docferry.plans.windows import row_number, sliced_window


class VirtualNode(NamedTuple):
    position: int
    shard: int


class SlotRange(NamedTuple):
    """A range of consecutive keys in one arc, mapped to consecutive slots in one shard."""

    arc: int
    start: int
    stop: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard, to every row.

    Keys and each shard's virtual nodes are hashed onto the same ring. In ring order, each key is
    assigned to the first node clockwise whose shard has spare capacity. Capacity is `1 + slack`
    times the mean load, so with no slack the row counts differ by at most one. Higher slack
    reassigns fewer rows when shards or rows are added.

    Null keys are treated like any other key. Rows with the same key are ordered by content hash and
    may overflow into several shards, so the load bound holds under any skew. The result is
    independent of the input partitioning.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative"
        )
    ring = build_ring(n_shards, virtual_nodes)
    rows = pack_with_locator(ensure_materialized(docs))
    position = xxhash64(field(key).cast("string"))
    keys = rows.select(
        LOCATOR, position.alias("position"), content_hash(rows).alias("content")
    )
    next_node_index = count_at_most([node.position for node in ring], col("position"))
    keys = keys.withColumn("arc", next_node_index % len(ring))

    # Safe to collect and broadcast: one arc per virtual node, and at most one extra range per shard.
    arc_sizes = dict(keys.groupBy("arc").count().collect())
    slot_ranges = create_literal_df(
        docs.sparkSession,
        fill_shards(
            ring,
            arc_sizes,
            compute_shard_capacities(sum(arc_sizes.values()), n_shards, slack),
        ),
        "arc int, start bigint, stop bigint, shard int, first_slot bigint",
    )
    ranked = sliced_window(
        keys, ["arc"], ["position", "content", LOCATOR], rank=row_number()
    )
    arc_offset = col("rank") - 1
    assignments = (
        ranked.join(broadcast(slot_ranges), "arc")
        .filter((arc_offset >= col("start")) & (arc_offset < col("stop")))
        .select(
            LOCATOR,
            "shard",
            (col("first_slot") + arc_offset - col("start")).alias("slot"),
        )
    )
    return unpack_rows(rows.join(assignments, LOCATOR), "shard", "slot")


def build_ring(n_shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Node positions do not depend on `n_shards`."""

    def hash_node(shard: int, replica: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big", signed=True)

    shards = range(n_shards)
    replicas = range(virtual_nodes)
    return sorted(VirtualNode(hash_node(s, r), s) for s in shards for r in replicas)


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum number of rows for each shard."""
    base_size, remainder = divmod(n_rows, n_shards)
    slack_capacity = math.floor((1 + slack) * n_rows / n_shards)
    return [
        max(base_size + (shard < remainder), slack_capacity)
        for shard in range(n_shards)
    ]


def fill_shards(
    ring: Sequence[VirtualNode], arc_sizes: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[SlotRange]:
    """Assign keys to shards one arc at a time. Arc i is the ring segment that ends at node i."""
    loads = [0] * len(capacities)
    for arc, size in sorted(arc_sizes.items()):
        n_assigned, node_index = 0, arc
        while n_assigned < size:
            shard = ring[node_index % len(ring)].shard
            if range_size := min(size - n_assigned, capacities[shard] - loads[shard]):
                yield SlotRange(
                    arc, n_assigned, n_assigned + range_size, shard, loads[shard]
                )
                n_assigned += range_size
                loads[shard] += range_size
            node_index += 1
