"""Queries on links between documents: invoice to vendor, and vendor to parent vendor."""

from pyspark.sql import DataFrame, SparkSession

from docferry.operators import links
from docferry.sources.tables import read_documents

LINK_NAMES = ("vendor", "parent")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links whose target document is missing from the store."""
    return links.dangling_references(read_documents(spark, data_dir), LINK_NAMES)


def resolve_link_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each vendor's parent links to the root, flagging cycles and broken links."""
    return links.resolve_link_chains(
        read_documents(spark, data_dir), "vendor", "parent"
    )


def fetch_linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disputed documents and their transitive references as a self-contained export."""
    docs = links.fetch_linked_documents(
        read_documents(spark, data_dir), "disputed", LINK_NAMES
    )
    return docs.select("uri", "n_hops", "content")
