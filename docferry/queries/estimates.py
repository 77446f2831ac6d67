"""Approximate statistics on the store and its change log, for sizing loads and exports."""

from pyspark.sql import DataFrame, SparkSession

from docferry.operators import estimates
from docferry.sources.tables import read_change_log, read_documents


def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URIs and document bodies the change log writes to each collection."""
    return estimates.approx_distinct_documents(read_change_log(spark, data_dir))


def approx_document_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate document size quantiles per collection."""
    return estimates.approx_size_quantiles(read_documents(spark, data_dir))


def approx_hot_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot URIs that account for at least 0.2% of all changes."""
    return estimates.approx_hot_uris(read_change_log(spark, data_dir))


def approx_uri_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the URIs into 16 ranges of roughly equal size for parallel reads."""
    return estimates.approx_uri_ranges(read_documents(spark, data_dir))
