"""Queries that create a database from the store, run maintenance and loads, and read the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from docferry.functions.tags import format_tags
from docferry.jobs import databases, upkeep
from docferry.plans.scratch import new_scratch_path
from docferry.queries.databases import monthly_changes
from docferry.queries.versions import MID_FEBRUARY
from docferry.sources.database import Database
from docferry.sources.tables import collection_scan, read_documents

MONTHS = ("january", "february", "march")
SPARE_SHARDS = ("spare/1", "spare/2", "spare/3")


def reorganize_database_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition a database between two loads, compact it and return its invoices."""
    target = new_scratch_path(spark, "reorganized")
    january, february, march = monthly_changes(spark, data_dir)
    databases.create_database(spark, data_dir, target)
    databases.apply_increment(january.union(march), target)
    field_specs = ["issued:date", "total:decimal(18,2)"]
    upkeep.reorganize_database(
        spark, target, by_collection=True, key_buckets=8, members=field_specs
    )
    databases.apply_increment(february, target)
    upkeep.compact_database(spark, target)
    invoices = collection_scan(spark, target, "invoice")
    return invoices.select(
        "uri", "content", format_tags().alias("tags"), "issued", "total"
    )


def rebalance_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the first host with three spare shards; return old and new document locations."""
    target = new_scratch_path(spark, "rebalanced")
    initial_load = databases.create_database(spark, data_dir, target)
    hosts = sorted({host for host, _ in Database(spark, target).shards})
    upkeep.rebalance_database(spark, target, add=SPARE_SHARDS, retire=hosts[:1])
    old_locations = read_documents(spark, target, initial_load.version).select(
        "uri", col("host").alias("old_host"), col("shard").alias("old_shard")
    )
    return old_locations.join(
        read_documents(spark, target).select("uri", "host", "shard"), "uri", "full"
    )


def export_changes_since_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from the February and March loads in a database with history disabled."""
    changes = upkeep.list_changes(
        spark, _load_monthly_increments(spark, data_dir), "january"
    )
    return changes.select("uri", "change", "content", format_tags().alias("tags"))


def undo_one_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents after rolling back the February load while keeping March's changes."""
    target = _load_monthly_increments(spark, data_dir)
    changes = upkeep.undo_load(spark, target, "february")
    docs = read_documents(spark, target).join(changes, "uri", "left")
    is_restored = coalesce("undone", lit(False)).alias("restored")
    return docs.select("uri", "content", format_tags().alias("tags"), is_restored)


def rewind_one_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable history in February, restore only invoices to mid-month and return all documents."""
    target = new_scratch_path(spark, "rewound")
    january, february, march = monthly_changes(spark, data_dir)
    databases.create_database(spark, data_dir, target)
    databases.apply_increment(january, target)
    upkeep.keep_history(spark, target)
    databases.apply_increment(february.union(march), target)
    upkeep.rewind(spark, target, MID_FEBRUARY, "invoice")
    return read_documents(spark, target).select(
        "uri", "content", format_tags().alias("tags")
    )


def _load_monthly_increments(spark: SparkSession, data_dir: str) -> str:
    target = new_scratch_path(spark, "monthly")
    databases.create_database(spark, data_dir, target)
    for month, changes in zip(MONTHS, monthly_changes(spark, data_dir)):
        databases.apply_increment(changes, target, month)
    return target
