"""Predefined reports over the `documents`, `labels`, `pages` and `benchmark` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    length,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
)

from docferry.filesystem import Location
from docferry.llm.decontamination import find_contamination
from docferry.llm.exact_duplicates import exact_duplicates
from docferry.llm.labels import is_held_out
from docferry.llm.mixing import mix_sources
from docferry.llm.near_duplicates import SimilarityConfig, near_duplicates
from docferry.llm.quality import fit_quality, score_quality
from docferry.llm.rows import text_or_empty
from docferry.llm.sharding import assign_shards
from docferry.llm.token_counts import count_tokens
from docferry.llm.toxicity import ToxicityTagger, fit_toxicity, score_toxicity
from docferry.llm.unigram import UnigramModel, encode_pieces
from docferry.llm.warc import read_warc, write_warc
from docferry.plans.scratch import new_scratch_path
from docferry.plans.sizes import repartition_small_input
from docferry.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
N_SHARDS = 16
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    grouped = near_duplicates(read_table(spark, sf_dir, "documents"), similarity)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage and read back the record metadata."""
    warc_dir = Location(spark, new_scratch_path(spark, "warc"))
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir.path)
    warc_dir.remove_at_exit()
    return read_warc(spark, warc_dir.path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents exceeding the context window."""
    token_counts = count_tokens(
        _texts(spark, sf_dir), resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    )
    return token_counts.select(
        "doc_id",
        octet_length(text_or_empty(col("text"))).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_pieces(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    model = UnigramModel.load(resolve_tokenizer_path(SENTENCEPIECE, tokenizer_dir))
    return encode_pieces(_texts(spark, sf_dir), model).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized, source-weighted mix."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    model = fit_quality(
        read_table(spark, sf_dir, "documents"), _read_training_labels(spark, sf_dir)
    )
    scored = score_quality(_texts(spark, sf_dir), model)
    return _select_predictions(scored, QUALITY_THRESHOLD, "good_share")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a toxicity tagger on the training split and score every document."""
    scored = score_toxicity(_texts(spark, sf_dir), train_toxicity_tagger(spark, sf_dir))
    return _select_predictions(
        scored, TOXICITY_THRESHOLD, size("spans").alias("n_spans")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards whose row counts differ by at most one."""
    content = text_or_empty(col("text")).cast("binary")
    summaries = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(summaries, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    grouped = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources in ascending order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def train_toxicity_tagger(spark: SparkSession, sf_dir: str) -> ToxicityTagger:
    """Fit a toxicity tagger on the labelled documents in `sf_dir`, excluding the held-out set."""
    return fit_toxicity(
        read_table(spark, sf_dir, "documents"), _read_training_labels(spark, sf_dir)
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def _select_predictions(
    scored: DataFrame, threshold: float, detail_col: Column | str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, detail_col
    )
