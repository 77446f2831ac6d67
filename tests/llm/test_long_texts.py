"""Test that a 20 MB text is never truncated. Every expected result depends on the end of the text."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, sha2
from tokenizers import Tokenizer

from docferry.llm.conversations import repair_conversations, build_repair_report
from docferry.llm.decontamination import find_contamination
from docferry.llm.exact_duplicates import exact_duplicates
from docferry.llm.fingerprints import Fingerprinter
from docferry.llm.mixing import mix_sources
from docferry.llm.near_duplicates import shingle_sets
from docferry.llm.quality import extract_line_features
from docferry.llm.sharding import assign_shards
from docferry.llm.token_counts import count_tokens
from docferry.llm.toxicity import fit_tagger_from_texts
from docferry.llm.unigram import UnigramModel
from docferry.llm.warc import read_warc, write_warc
from tests.llm.support import (
    BYTE_BPE_PATH,
    PIECE_BPE_PATH,
    TEXT_WITH_SOURCE_SCHEMA,
    generate_prose,
    get_shingles,
)
from tests.support import create_df, collect_sorted, write_parquet

# "zorgle" is a made-up word that stands in for a toxic term.
TEXT_SUFFIX = "\nand at last zorgle"
PASSAGE = generate_prose(random.Random(20), 10_000) + "\n"
N_REPEATS = 20_000_000 // len(PASSAGE) + 1
N_WORDS = 10_000 * N_REPEATS + 4


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("long") / "documents.parquet"
    return spark.read.parquet(
        write_parquet(
            path, [(1, PASSAGE * N_REPEATS + TEXT_SUFFIX, "s")], TEXT_WITH_SOURCE_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def texts():
    return pa.array([PASSAGE * N_REPEATS + TEXT_SUFFIX])


def test_extracts_all_shingles_and_lines(texts):
    assert len(shingle_sets(texts, 5)[0]) == len(
        get_shingles(PASSAGE * 2 + TEXT_SUFFIX, 5)
    )
    assert (
        len(extract_line_features(texts).lengths) == PASSAGE.count("\n") * N_REPEATS + 1
    )


def test_fingerprint_includes_last_words():
    variants = [
        "word " * 4_000_000 + TEXT_SUFFIX,
        "word " * 20 + TEXT_SUFFIX,
        "word " * 20,
    ]
    long_fingerprint, short_fingerprint, no_suffix_fingerprint = (
        Fingerprinter().pack(pa.array(variants)).to_pylist()
    )
    assert long_fingerprint == short_fingerprint != no_suffix_fingerprint


def test_unigram_encode_decode_round_trip(texts):
    model = UnigramModel.load(PIECE_BPE_PATH)
    assert model.decode(model.encode(texts)) == texts


def test_detects_toxic_word_at_end_of_text(texts):
    rng = random.Random(21)
    train_texts = [
        generate_prose(rng, 30) + " zorgle " * (n < 20) + generate_prose(rng, 30)
        for n in range(200)
    ]
    (result,) = (
        fit_tagger_from_texts(pa.array(train_texts), np.arange(200) < 20)
        .assess(texts)
        .to_pylist()
    )
    assert result["score"] > 0.5
    assert [span["end"] for span in result["spans"]] == [
        len(PASSAGE) * N_REPEATS + len(TEXT_SUFFIX)
    ]


def test_detects_contamination_at_end_of_text(spark, docs):
    result = find_contamination(
        docs, create_df(spark, [(7, TEXT_SUFFIX)], "item_id int, text string")
    )
    suffix_span = (N_WORDS - 4, N_WORDS)
    assert collect_sorted(result, "n_words", "spans", "item_ids") == [
        (N_WORDS, [suffix_span], [7])
    ]


def test_deduplicates_long_conversation_turn(docs):
    user_turn = docs.selectExpr("1 AS conv_id", "'user' AS role", "text || '?' AS text")
    turns = user_turn.selectExpr("*", "explode(array(0, 1)) AS turn")
    report = build_repair_report(repair_conversations(turns))
    digest = sha256_hex(f"user:{PASSAGE * N_REPEATS}{TEXT_SUFFIX}?\nassistant:")
    assert collect_sorted(report, "cost", "audit", "repaired_sha256") == [
        (5, "KDI", digest)
    ]


def test_exact_dedup_distinguishes_texts_by_last_character(docs):
    variants = docs.selectExpr(
        "text", "posexplode(array('a', 'b', 'a')) AS (doc_id, last)"
    )
    result = exact_duplicates(
        variants.select("doc_id", concat("text", "last").alias("text"))
    )
    assert collect_sorted(result, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_counts_all_tokens(docs):
    tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    one_passage_tokens, two_passage_tokens = (
        len(tokenizer.encode(PASSAGE * n + TEXT_SUFFIX, add_special_tokens=False))
        for n in (1, 2)
    )
    expected = one_passage_tokens + (two_passage_tokens - one_passage_tokens) * (
        N_REPEATS - 1
    )
    assert collect_sorted(count_tokens(docs, BYTE_BPE_PATH), "n_tokens") == [
        (expected,)
    ]


def test_mixing_and_sharding_preserve_full_text(docs):
    assert collect_sorted(mix_sources(docs, {"s": 1}), "size") == [(N_WORDS,)]
    sharded_df = assign_shards(docs, 2).select(sha2("text", 256))
    assert collect_sorted(sharded_df) == [
        (sha256_hex(PASSAGE * N_REPEATS + TEXT_SUFFIX),)
    ]


def test_warc_round_trip_preserves_full_text(spark, docs, target):
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
    )
    write_warc(pages, target)
    records = read_warc(spark, target, payloads=False)
    assert collect_sorted(records, "payload_digest") == [
        (sha256_hex(PASSAGE * N_REPEATS + TEXT_SUFFIX),)
    ]
