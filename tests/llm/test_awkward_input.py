"""Test every operator and pipeline stage on edge-case rows, conflicting columns and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from docferry.llm.decontamination import find_contamination
from docferry.llm.exact_duplicates import exact_duplicates
from docferry.llm.fingerprints import with_fingerprints
from docferry.llm.mixing import mix_sources
from docferry.llm.near_duplicates import near_duplicates
from docferry.llm.quality import fit_quality, score_quality
from docferry.llm.sharding import assign_shards
from docferry.llm.token_counts import count_tokens
from docferry.llm.toxicity import fit_toxicity, score_toxicity
from docferry.llm.unigram import UnigramModel, encode_pieces
from tests.llm.support import (
    BYTE_BPE_PATH,
    CONFLICTING_COLUMNS,
    PIECE_BPE_PATH,
    create_edge_case_documents,
)
from tests.support import to_multiset, create_df


def create_labels_df(docs):
    rows = [
        (20, 1, 1),
        (20, 0, 0),
        (21, 1, 0),
        (0, 0, 1),
        (3, None, None),
        (None, 1, 1),
    ]
    return create_df(docs.sparkSession, rows, "doc_id bigint, quality int, toxic int")


def create_benchmark_df(docs):
    return create_df(
        docs.sparkSession, [(1, "two words"), (None, None)], "item_id int, text string"
    )


OPERATORS = {
    "decontamination": (
        lambda docs: find_contamination(docs, create_benchmark_df(docs)),
        set(),
    ),
    "exact_duplicates": (exact_duplicates, {"kept"}),
    "near_duplicates": (near_duplicates, {"kept"}),
    "fingerprints": (with_fingerprints, set()),
    "mixing": (lambda docs: mix_sources(docs, {"s": 1, "t": 2, None: 3}), {"size"}),
    "sharding": (lambda docs: assign_shards(docs, 3), {"shard"}),
    "token_counts": (lambda docs: count_tokens(docs, BYTE_BPE_PATH), set()),
    "unigram": (
        lambda docs: encode_pieces(docs, UnigramModel.load(PIECE_BPE_PATH)),
        set(),
    ),
    "quality": (
        lambda docs: score_quality(docs, fit_quality(docs, create_labels_df(docs))),
        {"score"},
    ),
    "toxicity": (
        lambda docs: score_toxicity(docs, fit_toxicity(docs, create_labels_df(docs))),
        {"score"},
    ),
}

# Output row count per stage for the 13 edge-case rows. Mixing is omitted as it may upsample rows.
EXPECTED_ROW_COUNTS = {
    "toxicity": 13,
    "exact_dedup": 9,
    "near_dedup": 11,
    "sentencepiece": 13,
}

# (doc_id, source) of the rows that contain words and are not in the long text's source.
SMALL_SOURCES = [
    (3, "s"),
    (6, "s"),
    (20, "s"),
    (20, "s"),
    (4, None),
    (5, None),
    (None, None),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(spark, name):
    operator, overwritten_columns = OPERATORS[name]
    docs = create_edge_case_documents(spark)
    result = operator(docs)
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert to_multiset(
        (row.doc_id, row.text, row.source) for row in rows
    ) == to_multiset(row[:3] for row in docs.collect())
    assert {
        col for col in CONFLICTING_COLUMNS if any(row[col] != col for row in rows)
    } == overwritten_columns

    empty_result = operator(docs.limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_input_values(spark, sample_dir, name, stage):
    docs = create_edge_case_documents(spark)
    result = stage(spark, docs, sample_dir)
    rows = result.collect()
    if name == "mixing":
        # The long text holds almost all the words, so it appears once and the small sources are upsampled 3x.
        row_counts = Counter(
            (row.doc_id, row.source) for row in rows if row.source != "t"
        )
        assert row_counts == Counter(3 * SMALL_SOURCES)
        assert [row.doc_id for row in rows].count(21) == 1
    else:
        assert len(rows) == EXPECTED_ROW_COUNTS[name]
    if name == "sentencepiece":
        passthrough_df = docs.drop("text")
        assert to_multiset(
            row[: len(passthrough_df.columns)] for row in rows
        ) == to_multiset(passthrough_df.collect())
    else:
        assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
