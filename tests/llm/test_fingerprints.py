import random

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm.arrays import iter_slices
from docferry.llm.fingerprints import Fingerprinter, with_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_documents_df,
    generate_prose,
    get_shingles,
)


def jaccard(a, b):
    a, b = get_shingles(a, 5), get_shingles(b, 5)
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("n_words", [12, 100, 3_000])
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(bits, n_words):
    rng = random.Random(n_words)
    fingerprinter = Fingerprinter(bits=bits)
    word_lists = [generate_words(rng, n_words) for _ in range(120)]
    left = [" ".join(words) for words in word_lists]
    right = [
        " ".join(words[: n_words * 3 // 4] + generate_words(rng, n_words // 4))
        for words in word_lists
    ]
    estimates = fingerprinter.compare(
        fingerprinter.pack(pa.array(left)), fingerprinter.pack(pa.array(right))
    )
    errors = estimates.to_numpy() - list(map(jaccard, left, right))
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.1


def test_short_unrelated_texts_have_low_similarity():
    fingerprinter = Fingerprinter()
    fingerprints = fingerprinter.pack(pa.array(["", *(f"word{n}" for n in range(200))]))
    assert (
        np.max(fingerprinter.compare(fingerprints[:-1], fingerprints[1:]).to_numpy())
        < 0.1
    )


def test_fingerprint_is_independent_of_batching_case_and_whitespace():
    fingerprinter = Fingerprinter()
    rng = random.Random(7)
    texts = pa.array([generate_prose(rng, n) for n in (3, 0, 500, 40, 1, 6)])
    batched_fingerprints = pa.concat_arrays(
        list(map(fingerprinter.pack, iter_slices(texts, 100)))
    )
    assert batched_fingerprints == fingerprinter.pack(texts)
    assert (
        len(set(fingerprinter.pack(pa.array(["A  b\nC", " a b c"])).to_pylist())) == 1
    )


def test_fingerprints_on_spark(spark):
    fingerprinter = Fingerprinter()
    fingerprints_df = with_fingerprints(create_documents_df(spark, EDGE_CASE_TEXTS))
    rows = fingerprints_df.select(
        "fingerprint",
        fingerprinter.likeness("fingerprint", fingerprinter.fingerprint("text")),
        fingerprinter.likeness(
            "fingerprint", fingerprints_df.fingerprint.substr(1, 128).try_cast("binary")
        ),
    ).collect()
    assert {
        (len(fingerprint), *similarities) for fingerprint, *similarities in rows
    } == {(128, 1.0, 1.0)}
    assert len({bytes(row.fingerprint) for row in rows}) == len(EDGE_CASE_TEXTS) - 2
    assert (
        fingerprinter.compare(
            pa.nulls(1, pa.binary()), fingerprinter.pack(pa.array(["a"]))
        ).null_count
        == 1
    )
