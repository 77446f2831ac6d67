"""Queries that create databases in various layouts, apply incremental loads and read them back."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from docferry.functions.tags import format_tags
from docferry.jobs import databases, migrations, sequences
from docferry.jobs.merging import read_outcomes
from docferry.operators.versions import timestamp_literal
from docferry.plans.scratch import new_scratch_path
from docferry.queries.versions import FEBRUARY, MARCH, MID_FEBRUARY
from docferry.sources.tables import (
    collection_scan,
    read_change_log,
    read_documents,
    table_path,
)

PUBLISHED = ("disputed", "NorthVale", "northvale", "Île-Varenne", "archive")
INVOICE_MEMBERS = (
    "vendor:string",
    "issued:date",
    "total:decimal(18,2)",
    "paid:boolean",
)


def publish_database_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, apply the change log, then scan five collections and union the results."""
    target = new_scratch_path(spark, "published")
    databases.create_database(spark, data_dir, target, by_collection=True)
    databases.load_changes(spark, data_dir, target)

    def read_collection(name: str) -> DataFrame:
        docs = collection_scan(spark, target, name).withColumn("collection", lit(name))
        return docs.select("collection", "uri", "content", format_tags().alias("tags"))

    return reduce(DataFrame.union, map(read_collection, PUBLISHED))


def select_from_published_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undisputed invoices of two regions, skipping data pages that cannot match."""
    target = new_scratch_path(spark, "published")
    databases.create_database(spark, data_dir, target, by_collection=True)
    databases.load_changes(spark, data_dir, target)
    regions = ["NorthVale", "Île-Varenne"]
    docs = databases.read_collection(
        spark, target, "invoice", any_of=regions, none_of=["disputed"]
    )
    return docs.select("uri", "content", format_tags().alias("tags"))


def place_documents_on_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the imports and change log; return each document's host, shard and last writer."""
    target = new_scratch_path(spark, "placed")
    initial = databases.create_database(spark, data_dir, target)
    migrations.migrate_documents(spark, table_path(data_dir, "doc_imports"), target)
    databases.load_changes(spark, data_dir, target)

    import_outcomes = read_outcomes(spark, target, initial.version + 1).select(
        "uri", "outcome"
    )
    outcome = col("outcome")
    last_write = when(isnotnull("seq"), "change").when(outcome == "kept", "store")
    docs = read_documents(spark, target).join(import_outcomes, "uri", "left")
    return docs.select(
        "uri",
        last_write.otherwise("import").alias("last_write"),
        (outcome.isNull() | (outcome == "inserted")).alias("is_new"),
        "host",
        "shard",
    )


def restore_database_to_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time restore to mid-February after compacting the history before February."""
    database = new_scratch_path(spark, "live")
    target = new_scratch_path(spark, "restored")
    databases.create_database(spark, data_dir, database, history="month")
    for changes in monthly_changes(spark, data_dir):
        databases.apply_increment(changes, database)
    databases.compact_history(spark, database, FEBRUARY)
    restored = databases.restore_instant(spark, database, MID_FEBRUARY, target)
    return restored.select(
        "uri", "content", format_tags().alias("tags"), "seq", "afterwards"
    )


def load_sources_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, employee view and imports on top of the store; return the counts per load."""
    target = new_scratch_path(spark, "loaded")
    databases.create_database(spark, data_dir, target)
    feed_path, view_path, imports_path = (
        table_path(data_dir, name) for name in ("json_feed", "employees", "doc_imports")
    )
    load_configs = [
        {"name": "feed", "kind": "json", "source": feed_path, "collection": "feed"},
        {
            "name": "view",
            "kind": "view",
            "source": view_path,
            "newest_by": "modified_at",
        },
        {"name": "imports", "kind": "documents", "source": imports_path},
    ]
    return sequences.load_sources(spark, target, load_configs).select(
        "load_no", "load_name", "n_inserted", "n_replaced", "n_rejected", "n_docs"
    )


def query_database_by_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large paid invoices in a four-month range by filtering on materialized JSON fields.

    The change log is applied and disputed invoices are marked as paid before the query runs.
    """
    target = new_scratch_path(spark, "members")
    databases.create_database(spark, data_dir, target, members=INVOICE_MEMBERS)
    databases.load_changes(spark, data_dir, target)
    migrations.transform_collection(
        spark, target, target, "disputed", assign=["paid=true"]
    )
    predicate = "paid AND issued BETWEEN DATE '2024-10-01' AND DATE '2025-01-31' AND total >= 500"
    return databases.query_members(spark, target, predicate, "invoice").drop("paid")


def monthly_changes(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Split the change log into three increments: before February, February, and March onward."""
    log = read_change_log(spark, data_dir)
    ts = col("ts")
    february = timestamp_literal(log, FEBRUARY)
    march = timestamp_literal(log, MARCH)
    return map(log.where, (ts < february, (ts >= february) & (ts < march), ts >= march))
