from itertools import product

import pytest

from docferry.operators.batches import assign_batches, fetch_batches, interleave_batches
from tests.support import (
    CLUSTER_LIKE_CONF,
    create_df,
    get_executed_plan,
    settings,
    collect_sorted,
)

MANIFEST_SCHEMA = "host string, shard string, batch_no int"


def collect_ordered_batches(manifest_df) -> list[str]:
    rows = interleave_batches(manifest_df).orderBy("batch_position").collect()
    assert [row.batch_position for row in rows] == list(range(1, len(rows) + 1))
    return [f"{row.host}.{row.shard}.{row.batch_no}" for row in rows]


def test_only_last_batch_per_shard_is_partial(spark):
    keys = [(uri, "h", "s") for uri in ("9", "10", "a", "B", "é")] + [("z", "h", "t")]
    batched_df = assign_batches(
        create_df(spark, keys, "uri string, host string, shard string"), size=2
    )
    assert collect_sorted(batched_df, "uri", "batch_no", "batch_offset") == [
        ("10", 1, 1),
        ("9", 1, 2),
        ("B", 2, 1),
        ("a", 2, 2),
        ("z", 1, 1),
        ("é", 3, 1),
    ]


def test_interleaves_round_robin_by_host_then_shard(spark, cluster_like):
    manifest_df = create_df(spark, product("123", "123", (1, 2, 3)), MANIFEST_SCHEMA)
    assert collect_ordered_batches(manifest_df) == [
        f"{h}.{s}.{b}" for b, s, h in product("123", repeat=3)
    ]


def test_exhausted_shards_and_hosts_are_skipped(spark, cluster_like):
    batches = [("1", "1", 1), ("1", "1", 2), ("1", "1", 3), ("1", "2", 1)]
    batches += [("2", "1", 1), ("2", "1", 2)]
    expected = ["1.1.1", "2.1.1", "1.2.1", "2.1.2", "1.1.2", "1.1.3"]
    assert (
        collect_ordered_batches(create_df(spark, batches, MANIFEST_SCHEMA)) == expected
    )


def test_small_manifest_avoids_shuffle_and_matches_distributed_order(spark):
    batches = [*product("12", "ab", (1, 2)), ("3", "a", 1), (None, None, 1)]
    manifest_df = create_df(spark, batches, MANIFEST_SCHEMA)
    no_shuffle_df = interleave_batches(manifest_df)
    assert "Exchange" not in get_executed_plan(no_shuffle_df)
    with settings(spark, CLUSTER_LIKE_CONF):
        distributed_df = interleave_batches(manifest_df)
    assert no_shuffle_df.dtypes == distributed_df.dtypes and collect_sorted(
        no_shuffle_df
    ) == collect_sorted(distributed_df)


def test_fetch_fails_when_listed_document_is_missing(spark):
    listed_df = create_df(spark, [("a",), ("b",)], "uri string")
    existing_df = create_df(spark, [("a",)], "uri string")
    with pytest.raises(Exception, match="cannot be fetched: b"):
        fetch_batches(listed_df, existing_df).count()
