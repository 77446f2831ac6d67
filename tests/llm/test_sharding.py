from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from docferry.llm.sharding import assign_shards, build_ring, compute_shard_capacities
from tests.llm.support import TEXT_SCHEMA
from tests.support import collect_as_map, create_df, get_executed_plan, collect_sorted


def assign_shards_sequentially(positions, n_shards, slack):
    ring = build_ring(n_shards, 8)
    capacities = compute_shard_capacities(len(positions), n_shards, slack)
    loads = Counter()
    assignments = []

    def find_successor(position):
        return next((n for n, node in enumerate(ring) if node.position > position), 0)

    for key in sorted(
        positions, key=lambda key: (find_successor(positions[key]), positions[key])
    ):
        start = find_successor(positions[key])
        shard = next(
            n.shard
            for n in ring[start:] + ring[:start]
            if loads[n.shard] < capacities[n.shard]
        )
        assignments.append((key, shard, loads[shard]))
        loads[shard] += 1
    return sorted(assignments, key=repr)


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assigns_keys_to_next_shard_on_ring_with_capacity(spark, cluster_like, slack):
    keys_df = spark.range(503).toDF("doc_id")
    positions = dict(
        keys_df.select("doc_id", xxhash64(col("doc_id").cast("string"))).collect()
    )
    sharded_df = assign_shards(keys_df.repartition(3), 5, virtual_nodes=8, slack=slack)
    assert collect_sorted(sharded_df) == assign_shards_sequentially(positions, 5, slack)
    assert "Python" not in get_executed_plan(sharded_df)


def test_hot_key_overflows_and_shards_stay_balanced(spark, cluster_like):
    rows = [(7, "same")] * 100 + [(None, str(n)) for n in range(50)]
    rows += [(n, None) for n in range(53)]
    slots = collect_sorted(
        assign_shards(create_df(spark, rows, TEXT_SCHEMA), 16), "shard", "slot"
    )
    assert set(slots) == {
        (shard, slot) for shard in range(16) for slot in range(12 + (shard < 11))
    }
    assert len(slots) == len(rows)


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.16), (0.25, 0.08)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    sharded_dfs = (
        assign_shards(keys_df, n_shards, slack=slack) for n_shards in (16, 17)
    )
    before, after = (collect_as_map(df, "doc_id", "shard") for df in sharded_dfs)
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)
