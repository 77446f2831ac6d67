"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from docferry.functions.columns import ColumnOrName, column
from docferry.llm.rows import text_or_empty
from docferry.plans.scratch import materialize


def is_held_out(doc_id: ColumnOrName = "doc_id", folds: int = 5) -> Column:
    """Return whether the CRC-32 of the id as a string is divisible by `folds`; false for null."""
    return coalesce(crc32(column(doc_id).cast("string")) % folds == 0, lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` rows per class, with `text`, boolean `label` and sort key `lot`.

    Ids are sampled by hash, so the result does not depend on partitioning, and only the sampled ids
    are broadcast. Labels other than 0 and 1 are ignored, and an id with both counts as 1. Rows with
    duplicate ids are deduplicated by keeping the last text in code point order; only those texts
    are shuffled.
    """
    label_value = column(label_col).cast("int")
    valid_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label_value) == 1).alias("label"))
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    positives, negatives = (
        valid_labels.filter(col("label") == class_label)
        .orderBy(*hash_order)
        .limit(max_per_class)
        for class_label in (True, False)
    )
    matched_ids = docs.select("doc_id").join(
        broadcast(positives.union(negatives)), "doc_id"
    )
    id_counts = materialize(matched_ids.groupBy("doc_id", "label").count())
    texts = docs.select("doc_id", text_or_empty(col("text")).alias("text"))
    unique_docs, duplicate_docs = (
        texts.join(broadcast(id_counts.filter(count_filter).drop("count")), "doc_id")
        for count_filter in (col("count") == 1, col("count") > 1)
    )
    deduplicated_docs = duplicate_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    sampled_docs = unique_docs.unionByName(deduplicated_docs)
    return sampled_docs.select("text", "label", xxhash64("doc_id", "text").alias("lot"))
