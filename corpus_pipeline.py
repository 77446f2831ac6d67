"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage consumes the output of the previous one. All but the last return complete rows with the
input schema, including any extra columns. Null text is treated as empty, duplicate rows and ids are
treated as separate documents, and empty input produces empty output. Each text is processed in full
by a single task, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession

from docferry.llm.exact_duplicates import drop_exact_duplicates
from docferry.llm.mixing import sample_mixed_documents
from docferry.llm.near_duplicates import drop_near_duplicates
from docferry.llm.queries import (
    SENTENCEPIECE,
    cyclic_weights,
    resolve_tokenizer_path,
    train_toxicity_tagger,
)
from docferry.llm.toxicity import drop_toxic
from docferry.llm.unigram import UnigramModel, encode_pieces
from docferry.plans.scratch import materialize
from docferry.plans.sizes import repartition_small_input
from docferry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a toxic passage, using a tagger trained on labels in `sf_dir`."""
    return drop_toxic(
        repartition_small_input(docs), train_toxicity_tagger(spark, sf_dir)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target weight.

    A document appears at most three times and keeps its id. Documents with no words are dropped.
    """
    return sample_mixed_documents(docs, cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    model = UnigramModel.load(resolve_tokenizer_path(SENTENCEPIECE))
    return encode_pieces(repartition_small_input(docs), model).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
