"""Queries that plan a parallel export of the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from docferry.jobs import analytics
from docferry.operators import batches
from docferry.operators.batches import BATCH_SIZE, PLACEMENT_COLUMNS
from docferry.sources.tables import collection_scan, read_documents

SMALL_BATCH_SIZE = 50


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document an export batch and an offset within that batch."""
    return batches.assign_batches(read_documents(spark, data_dir))


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and key range of each invoice export batch."""
    invoices = collection_scan(spark, data_dir, "invoice")
    return batches.batch_manifest(batches.assign_batches(invoices))


def interleave_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifests for the default and small batch sizes, each with its execution order."""
    batch_sizes = explode(lit([BATCH_SIZE, SMALL_BATCH_SIZE]))
    numbered_df = batches.add_uri_row_numbers(
        read_documents(spark, data_dir)
    ).withColumn("batch_size", batch_sizes)
    batched_df = batches.cut_batches(numbered_df, col("batch_size"))
    manifests_df = batches.batch_manifest(
        batched_df, ["batch_size", *PLACEMENT_COLUMNS]
    )
    return batches.interleave_batches(manifests_df, within=["batch_size"])


def batched_collection_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and fetch the invoices in batches, returning the document count of each batch."""
    return analytics.read_in_batches(spark, data_dir, "invoice")
