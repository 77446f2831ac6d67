import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from docferry.llm import queries, queries_sql
from docferry.llm.unigram import UnigramModel, decode_pieces
from tests.llm.support import (
    BYTE_BPE_PATH,
    PIECE_BPE_PATH,
    TEXT_WITH_SOURCE_SCHEMA,
    generate_prose,
    split_words,
)
from tests.support import assert_matches_sql, collect_as_map, read_rows, write_parquet


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.archived_pages,
        queries.exact_duplicate_groups,
        queries.benchmark_contamination,
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    encodings = Tokenizer.from_file(BYTE_BPE_PATH).encode_batch(list(texts.values()))
    assert sorted(queries.document_token_counts(spark, sample_dir).collect()) == sorted(
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(texts.items(), encodings)
    )


def test_pieces_decode_to_original_text(spark, sample_dir, texts):
    decoded_col = decode_pieces("token_ids", UnigramModel.load(PIECE_BPE_PATH))
    pieces_df = queries.document_pieces(spark, sample_dir).withColumn(
        "text", decoded_col
    )
    assert collect_as_map(pieces_df, "doc_id", "text") == texts


def test_source_mix_preserves_corpus_size(spark, sample_dir, texts):
    mix_df = queries.source_mix(spark, sample_dir).cache()
    assert collect_as_map(mix_df, "doc_id", "size") == {
        n: len(split_words(text)) for n, text in texts.items()
    }
    source_totals = (
        mix_df.groupBy("source_size", "target").agg(F.sum("taken")).collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(row[0] for row in source_totals)
    )
    assert all(
        sampled == pytest.approx(target, rel=0.001)
        for _, target, sampled in source_totals
    )


def test_shards_are_balanced(spark, sample_dir, texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    counts = Counter(row.shard for row in rows)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_and_recall_on_held_out_documents(
    spark, sample_dir, query, label
):
    true_labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    rows = query(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in test_rows
    ) > 0.95 * len(test_rows)
    for class_label in (0, 1):
        predictions = [
            row.predicted for row in test_rows if true_labels[row.doc_id] == class_label
        ]
        assert predictions.count(class_label) >= 0.8 * len(predictions) > 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    clean = [generate_prose(rng, 200) for _ in range(60)]
    # "zorgle" is an insult made up for this test.
    toxic = [
        f"{generate_prose(rng, 30)} zorgle {generate_prose(rng, 30)}" for _ in range(20)
    ]
    duplicates = [text.replace(" ", "  ") for text in clean[:5]] + [
        f"{t} more" for t in clean[5:10]
    ]
    rows = [(n, text, "ab"[n % 2]) for n, text in enumerate(clean + toxic + duplicates)]
    labels = [(n, int(n >= 60)) for n in range(75)]
    write_parquet(tmp_path / "documents.parquet", rows, TEXT_WITH_SOURCE_SCHEMA)
    write_parquet(tmp_path / "labels.parquet", labels, "doc_id bigint, toxic int")

    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    decoded_df = result_df.withColumn(
        "text", decode_pieces("token_ids", UnigramModel.load(PIECE_BPE_PATH))
    )
    mixed_rows = decoded_df.select("doc_id", "text", "source").collect()
    assert set(mixed_rows) <= set(rows[:60])
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"a": 20, "b": 40}, abs=1
    )
