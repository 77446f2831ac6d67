"""Queries for config-driven migrations and pre-migration validation."""

import tomllib
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from docferry.functions.tokens import count_values
from docferry.jobs import analytics, databases, merging, migrations, screening, upkeep
from docferry.operators.extraction import Member, extract_fields
from docferry.plans.scratch import new_scratch_path
from docferry.queries.databases import monthly_changes
from docferry.sources.ledger import read_quarantine
from docferry.sources.rules import parse_quarantined_documents
from docferry.sources.tables import read_documents, read_table, table_path


def migrate_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate orders to documents with nested customers and line items, using `orders.toml`."""
    target = new_scratch_path(spark, "orders")
    migrations.migrate_by_mapping(
        spark, target, _load_toml_resource("orders.toml"), data_dir
    )
    return read_documents(spark, target).select("uri", "content", "n_lines")


def sync_collection_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync employee documents with their source view and return the upserts and deletes."""
    target = new_scratch_path(spark, "synced")
    initial_load = databases.create_database(spark, data_dir, target)
    migrations.sync_by_mapping(
        spark, target, _load_toml_resource("employees.toml"), data_dir
    )
    return upkeep.list_changes(spark, target, initial_load.load_name).select(
        "uri", "change", "content"
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate invoices against the rules in `invoices.toml` and return all violations."""
    rules = _load_toml_resource("invoices.toml")
    return analytics.validate_collection(spark, data_dir, rules, "invoice").violations


def screen_and_repair_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported URI's outcome after strict invoice validation and a relaxed retry.

    The retry accepts string totals and marks the invoice as unpaid pending review.
    """
    target = new_scratch_path(spark, "screened")
    databases.create_database(spark, data_dir, target)
    strict_rules = {"total": "number", "vendor": "string", "paid": "boolean"}
    source = table_path(data_dir, "doc_imports")
    first_load = screening.migrate_screened(
        spark, source, target, strict_rules, "invoice", name="imports"
    )
    relaxed_rules = {**strict_rules, "total": {"kind": ["number", "string"]}}
    retry_load = screening.retry_rejects(
        spark, target, "imports", relaxed_rules, assign=["paid=false"]
    )

    def read_written_uris(version: int, status: str) -> DataFrame:
        docs = merging.read_outcomes(spark, target, version).filter(
            col("outcome") != "kept"
        )
        return docs.select(
            "uri", lit(status).alias("fate"), lit(0).alias("n_violations")
        )

    violation_counts = (
        screening.list_broken_rules(spark, target, "imports").groupBy("uri").count()
    )
    loaded = read_written_uris(first_load.version, "accepted").union(
        read_written_uris(retry_load.version, "repaired")
    )
    return loaded.union(violation_counts.select("uri", lit("quarantined"), "count"))


def enforce_rules_on_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log with validation; return content and rejected version count per URI."""
    target = new_scratch_path(spark, "ruled")
    databases.create_database(spark, data_dir, target)
    rules = {
        "invoice": {"total": "number", "paid": "boolean"},
        "vendor": {"name": "string"},
    }
    for collection, collection_rules in rules.items():
        screening.enforce_rules(
            spark, target, collection, collection_rules, quarantine=True
        )
    january, february, march = monthly_changes(spark, data_dir)
    databases.apply_increment(january.union(march), target)
    databases.apply_increment(february, target)

    quarantined = parse_quarantined_documents(read_quarantine(spark, target))
    reject_counts = quarantined.groupBy("uri").agg(count("*").alias("n_refused"))
    docs = read_documents(spark, target).select(
        "uri", lit(True).alias("is_stored"), "content"
    )
    return docs.join(reject_counts, "uri", "full").fillna(
        {"is_stored": False, "n_refused": 0}
    )


def migration_member_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored document fields that migrating the imports would add, remove or change."""
    return migrations.diff_migration(
        spark, table_path(data_dir, "doc_imports"), data_dir
    )


def merge_results_into_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the store with each vendor's delivery count and last ship date in `ext.deliveries`."""
    target = new_scratch_path(spark, "enriched")
    databases.create_database(spark, data_dir, target)
    vendor_stats = (
        read_table(spark, data_dir, "deliveries")
        .dropna(subset=["vendor_uri"])
        .groupBy("vendor_uri")
        .agg(count("*").alias("count"), F.max("shipped_at").cast("date").alias("last"))
    )
    merging.merge_into_documents(vendor_stats, target, "ext.deliveries")

    is_merged = (col("outcome") == "replaced").alias("merged")
    docs = merging.read_outcomes(spark, target).select("uri", is_merged, "content")
    fields = {
        "n_deliveries": Member("ext.deliveries.count", "bigint"),
        "last_shipped": Member("ext.deliveries.last", "date"),
    }
    enriched = extract_fields(docs.filter("merged"), fields)
    enriched = enriched.withColumn("n_values", count_values("content").cast("bigint"))
    return enriched.unionByName(docs.filter("NOT merged"), allowMissingColumns=True)


def _load_toml_resource(name: str) -> dict:
    return tomllib.loads(resources.files(__package__).joinpath(name).read_text("utf-8"))
