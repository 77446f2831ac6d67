"""Test column pruning, predicate pushdown, shuffle avoidance and idempotent task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col, md5, udf

from docferry.operators.loading import (
    key_reject_reason,
    build_reject_records,
    upsert_by_uri,
)
from docferry.queries import batches, collections, estimates, versions
from docferry.sources.database import Database
from docferry.sources.sinks import save_json
from docferry.sources.tables import read_documents, read_table
from tests.support import collect_as_map, documents, get_executed_plan, settings


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize(
    "query",
    [
        collections.collection_uris,
        collections.collection_count,
        versions.count_collection_at_snapshot,
        versions.daily_collection_sizes,
        estimates.approx_hot_uris,
        batches.assign_batches,
    ],
)
def test_metadata_only_queries_prune_content_column(spark, sample_dir, query):
    scanned_columns = get_scanned_columns(query(spark, sample_dir))
    assert scanned_columns and "content" not in scanned_columns


def test_snapshot_timestamp_filter_is_pushed_down(spark, sample_dir):
    assert "LessThanOrEqual(ts,2025-02-15" in get_executed_plan(
        versions.snapshot_read(spark, sample_dir)
    )


@pytest.mark.parametrize("key", ["employee_id", "email"])
def test_null_key_filter_is_pushed_down(spark, sample_dir, key):
    employees_df = read_table(spark, sample_dir, "employees")
    plan_parts = get_executed_plan(
        build_reject_records(employees_df, key_reject_reason(employees_df, key))
    ).split("PushedFilters")
    assert f"IsNull({key})" in plan_parts[1]


def test_small_upsert_does_not_shuffle_existing_documents(spark):
    id_str = col("id").cast("string")
    store_df = spark.range(10**9).select(
        id_str.alias("uri"),
        md5(id_str).alias("content"),
        array(id_str).alias("collections"),
    )
    merged_df = upsert_by_uri(store_df, documents(spark, {"7": {}}))
    plan = get_executed_plan(merged_df.filter("outcome = 'kept'"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_task_retry_does_not_duplicate_documents(spark, target):
    @udf("string", useArrow=False)
    def flaky_payload(n):
        if n % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return "{" if n % 100 == 0 else str(n)

    df = spark.range(1_000, numPartitions=2).select(flaky_payload("id").alias("text"))
    assert save_json(df, "text", target, quarantine=True) == (990, 10)
    contents = collect_as_map(read_documents(spark, target), "uri", "content")
    assert sorted(map(int, contents.values())) == [n for n in range(1_000) if n % 100]
    assert Database(spark, target).unused_folders() == []
