"""Queries that read, tag and compute statistics for collections in the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, size

from docferry.functions.tags import distinct_tags, format_tags
from docferry.jobs import analytics
from docferry.operators import collections
from docferry.operators.batches import BATCH_SIZE
from docferry.operators.extraction import extract_fields
from docferry.plans.scratch import new_scratch_path
from docferry.sources import tables
from docferry.sources.json_lines import read_export
from docferry.sources.tables import REQUEST_SCHEMA, read_documents, read_table


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents in the NorthVale region's collection, with their tags."""
    docs = tables.collection_scan(spark, data_dir, "NorthVale")
    return docs.select("uri", "content", format_tags().alias("tags"))


def collection_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URI, host and shard of each open invoice."""
    return collections.collection_uris(read_documents(spark, data_dir), "open")


def collection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices in the store."""
    return collections.collection_count(read_documents(spark, data_dir), "invoice")


def collection_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open or disputed invoices, excluding the two largest regions."""
    docs = collections.collection_filter(
        read_documents(spark, data_dir),
        all_of="invoice",
        any_of=["open", "disputed"],
        none_of=["NorthVale", "SouthMere"],
    )
    return docs.select("uri", "content", size(distinct_tags()).alias("n_tags"))


def fetch_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents whose URIs appear in `fetch_requests`."""
    requests = read_table(spark, data_dir, "fetch_requests", REQUEST_SCHEMA)
    return collections.fetch_by_uri(read_documents(spark, data_dir), requests).select(
        "uri", "content"
    )


def tag_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each document with `export-2025` and its `type`; list all tags and flag the new ones."""
    docs = extract_fields(read_documents(spark, data_dir), {"type": "string"})
    docs = docs.withColumn("before", distinct_tags())
    tagged = collections.tag_collections(docs, "export-2025", "", col("type"))
    return collections.explode_collections(tagged, "uri", "before").select(
        "uri",
        "collection",
        (~array_contains("before", col("collection"))).alias("added"),
    )


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and bytes per collection, including `archive` even if it is empty."""
    return collections.collection_counts(
        read_documents(spark, data_dir), expected="archive"
    )


def collection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of collections that share documents."""
    return collections.collection_overlap(read_documents(spark, data_dir))


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly each collection is distributed across shards."""
    return collections.shard_balance(read_documents(spark, data_dir), BATCH_SIZE)


def export_collection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the NorthVale collection to JSON Lines files and read it back."""
    target = new_scratch_path(spark, "export")
    analytics.export_collection(spark, data_dir, "NorthVale", target)
    return read_export(spark, target).select(
        "uri", "host", "content", format_tags().alias("tags")
    )
