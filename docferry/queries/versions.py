"""Point-in-time queries over the document store and its change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docferry.functions.tags import format_tags
from docferry.jobs import analytics, migrations
from docferry.operators import versions
from docferry.plans.scratch import new_scratch_path
from docferry.sources.tables import (
    REQUEST_SCHEMA,
    read_change_log,
    read_documents,
    read_store_and_log,
    read_table,
)

FEBRUARY = "2025-02-01 00:00:00"
MID_FEBRUARY = "2025-02-15 00:00:00"
MARCH = "2025-03-01 00:00:00"


def count_collection_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the NorthVale collection as of mid-February."""
    return analytics.count_collection(spark, data_dir, "NorthVale", MID_FEBRUARY)


def read_collection_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read NorthVale as of mid-February from the store and log, with each last change's `seq`."""
    store, log = read_store_and_log(spark, data_dir)
    docs = versions.snapshot_read(log, MID_FEBRUARY, "NorthVale", store)
    return docs.select("uri", "content", format_tags().alias("tags"), "seq")


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents tagged `open` as of mid-February, using only the change log."""
    docs = versions.snapshot_read(
        read_change_log(spark, data_dir), MID_FEBRUARY, "open"
    )
    return docs.drop("collections")


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change log into the store; return documents with their last change's `seq`."""
    target = new_scratch_path(spark, "current")
    migrations.apply_changes(spark, data_dir, target)
    return read_documents(spark, target).select(
        "uri", "content", format_tags().alias("tags"), "seq"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents added, removed or modified in February, for an incremental export."""
    return versions.snapshot_diff(*read_store_and_log(spark, data_dir), FEBRUARY, MARCH)


def fetch_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested document as of the requested timestamp."""
    requests = read_table(spark, data_dir, "fetch_requests", REQUEST_SCHEMA)
    return versions.fetch_as_of(requests, *read_store_and_log(spark, data_dir))


def document_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one version per change, with its validity interval."""
    return versions.version_history(read_change_log(spark, data_dir))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the entries needed for snapshots from March onward."""
    target = new_scratch_path(spark, "compacted")
    migrations.compact_changes(spark, data_dir, target, MARCH)
    return read_change_log(spark, target).select(
        "seq", "uri", "ts", "deleted", "content"
    )


def daily_collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day document count per collection for each day of Q1 2025."""
    store, log = read_store_and_log(spark, data_dir)
    return versions.daily_collection_sizes(
        store, log, date(2025, 1, 1), date(2025, 3, 31)
    )
