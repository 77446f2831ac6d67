import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lit, spark_partition_id, uuid, when

from docferry.filesystem import Location
from docferry.plans import filters
from docferry.plans.joins import prepare_join_keys, salted_join
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import (
    materialize,
    materialize_and_cleanup,
    materialize_split,
    scratch_scope,
    get_scratch_dir,
)
from docferry.plans.sizes import repartition_small_input
from docferry.plans.windows import (
    lag,
    last_non_null,
    lead,
    row_number,
    sliced_window,
    sum_preceding,
)
from tests.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    settings,
    collect_sorted,
)


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_partitions(spark, cluster_like):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window_functions(spark, many_partitions, keys):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None] * 3 + list("abxyz")
    data = [
        (rng.choice(groups), n, n if rng.random() < 0.01 else None)
        for n in range(1_500)
    ]
    df = create_df(spark, [*data, ("alone", -1, 1)], "key string, n int, v int")

    window = Window.partitionBy(*keys or [lit(0)]).orderBy("n")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.lag("v").over(window),
        F.lead("v").over(window),
        last("v", ignorenulls=True).over(window),
    )
    sliced_df = sliced_window(
        df,
        keys,
        ["n"],
        place=row_number(),
        before=lag("v"),
        after=lead("v"),
        known=last_non_null("v"),
    )
    assert to_multiset(sliced_df.collect()) == to_multiset(expected_df.collect())


def test_sliced_window_distributes_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(30_000).withColumn("key", expr("IF(id % 10 > 0, 0, id)"))
    numbered_df = sliced_window(df, ["key"], ["id"], place=row_number())
    assert largest_partition_fraction(numbered_df.filter("place > 0")) < 0.1
    assert (
        "Exchange hashpartitioning(_slice"
        not in get_executed_plan(numbered_df).split("Broadcast")[0]
    )


def test_sliced_window_handles_empty_input(spark):
    assert sliced_window(spark.range(0), [], ["id"], place=row_number()).collect() == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_partitions, how):
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") % 50)
    df = spark.range(9_000).select(key.alias("key"), "id")
    lookup_rows = [(7, "a"), (7, "b"), (8, "c"), (99, "d"), (None, "e")]
    lookup_df = create_df(spark, lookup_rows, "key bigint, v string")
    salted_df = salted_join(df, lookup_df, ["key"], how, ["id"])
    assert "_salt" in get_executed_plan(salted_df)
    assert to_multiset(salted_df.collect()) == to_multiset(
        df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(60_000).withColumn("key", expr("IF(id % 2 = 0, 0, id)"))
    lookup_df = spark.range(100).toDF("key").withColumn("v", col("key") + 1)
    joined_df = salted_join(df, lookup_df, ["key"], "left", ["id"])
    assert largest_partition_fraction(joined_df.filter("v IS NULL OR v > 0")) < 0.2


def test_salted_join_skips_salting_for_small_lookup_and_rejects_full_join(spark):
    joined_df = salted_join(spark.range(9_000), spark.range(5), ["id"], "inner", ["id"])
    assert "_salt" not in get_executed_plan(joined_df)
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", ["id"])


def test_low_cardinality_join_keys_from_large_table_are_broadcast(spark):
    keys_df = prepare_join_keys(
        spark.range(3_000_000).select((col("id") % 5).alias("id")), ["id"]
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(10**9).join(keys_df, "id", "left_semi")
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    data = [
        ("a", 1, "x"),
        ("a", None, "z"),
        ("a", 1, "y"),
        ("b", None, None),
        (None, 2, "n"),
    ]
    df = create_df(spark, data, "`k.1` string, t int, v string")
    latest_df = latest_per_key(df, ["k.1"], ["t"])
    assert collect_sorted(latest_df) == [
        ("a", 1, "y"),
        ("b", None, None),
        (None, 2, "n"),
    ]
    assert "partial_max" in get_executed_plan(latest_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5).withColumn("lot", uuid()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert collect_sorted(df) == collect_sorted(df)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_materialize_split_returns_none_for_empty_side(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "n int")
    matched_df, unmatched_df = materialize_split(df, col("n") < 2)
    assert (collect_sorted(matched_df), collect_sorted(unmatched_df)) == (
        [(1,)],
        [(2,), (None,)],
    )
    assert materialize_split(df, col("n") > 2)[0] is None


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_repartitions_small_input_but_not_tiny_input(spark, tmp_path):
    for name, n_rows in (("tiny", 10), ("modest", 60_000)):
        spark.range(n_rows, numPartitions=1).select(uuid()).write.parquet(
            str(tmp_path / name)
        )
    assert "Exchange" not in get_executed_plan(
        repartition_small_input(spark.read.parquet(str(tmp_path / "tiny")))
    )
    assert "Exchange" in get_executed_plan(
        repartition_small_input(spark.read.parquet(str(tmp_path / "modest")))
    )


@pytest.mark.parametrize("words", [4, filters.FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, cluster_like, monkeypatch, words
):
    monkeypatch.setattr(filters, "FILTER_WORDS", words)
    df = create_df(
        spark,
        [(n % 2_000 or None, "w") for n in range(4_000)],
        "k bigint, _word string",
    )
    keys_df = create_df(spark, [(n,) for n in range(1, 2_000, 10)], "k int")
    candidate_keys = {
        row.k for row in filters.bloom_prefilter(df, keys_df, ["k"]).collect()
    }
    assert candidate_keys >= set(range(1, 2_000, 10)) and (
        len(candidate_keys) < 210
    ) == (words > 4)
    assert collect_sorted(filters.excluding(df, keys_df, ["k"])) == collect_sorted(
        df.join(keys_df, "k", "left_anti")
    )


@pytest.mark.parametrize(("n_keys", "most_passing"), [(100, 200), (1_000, 2_000)])
def test_bloom_filter_grows_and_is_skipped_when_saturated(
    spark, cluster_like, monkeypatch, n_keys, most_passing
):
    monkeypatch.setattr(filters, "FILTER_WORDS", 8)
    df = spark.range(2_000)
    keys_df = spark.range(n_keys)
    assert (
        n_keys <= filters.bloom_prefilter(df, keys_df, ["id"]).count() <= most_passing
    )
    unmatched_df = filters.excluding(df, keys_df, ["id"])
    assert ("Broadcast" in get_executed_plan(unmatched_df)) == (n_keys == 100)
    assert (
        filters.bloom_semi_join(df, keys_df, ["id"]).count(),
        unmatched_df.count(),
    ) == (n_keys, 2_000 - n_keys)


def test_running_sum_accumulates_across_slices(spark, cluster_like):
    df = create_df(
        spark, [("hot" if n % 5 else None, n) for n in range(200)], "k string, n int"
    )
    expected_sum = F.sum("n").over(Window.partitionBy("k").orderBy("n")) - col("n")
    summed_df = sliced_window(df, ["k"], ["n"], before=sum_preceding("n"))
    assert collect_sorted(summed_df) == collect_sorted(
        df.withColumn("before", expected_sum)
    )


def test_materialize_and_cleanup_deletes_intermediate_tables(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    assert collect_sorted(materialize_and_cleanup(build)) == [(1,), (2,)]
    assert not Location(spark, intermediates[0].inputFiles()[0]).exists()
