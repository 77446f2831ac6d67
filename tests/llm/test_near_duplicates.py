import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import near_duplicates as module
from docferry.llm.components import connected_components
from docferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicates,
    shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_words,
    create_documents_df,
    get_shingles,
)
from tests.support import collect_as_map, create_df, collect_sorted


def brute_force_clusters(texts, similarity):
    shingles = [get_shingles(text, similarity.shingle_words) for text in texts]
    roots = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if a and len(a & b) >= Fraction(str(similarity.threshold)) * len(a | b):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return sorted(
        ((n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)),
        key=repr,
    )


def generate_overlapping_corpus(rng):
    """Generate variants of a base text, a chain of cumulative edits and texts sharing a passage."""

    def replace_random_words(words, n_edits):
        words = list(words)
        for word in generate_words(rng, n_edits):
            words[rng.randrange(len(words))] = word
        return words

    base = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    texts = [replace_random_words(base, rng.randrange(1, 6)) for _ in range(120)]
    chain = generate_words(rng, 150)
    texts += [chain := replace_random_words(chain, 2) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(2, 40)) + passage for _ in range(100)]
    texts += [generate_words(rng, 50) for _ in range(30)] + [passage[:50]] * 20
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS + ["ONE", "two words"]


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 0.85)])
def test_components_match_brute_force(spark, cluster_like, similarity):
    texts = generate_overlapping_corpus(random.Random(similarity.shingle_words))
    result_df = near_duplicates(create_documents_df(spark, texts), similarity)
    actual = collect_sorted(result_df, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == brute_force_clusters(texts, similarity)


def generate_template_variants(count):
    """Generate 300-word texts with 12 of 74 template slots altered, plus a few closer variants."""
    rng = random.Random(4)
    template = [f"w{n}" for n in range(300)]
    variable_slots = range(2, 298, 4)
    changes = []
    for n in range(count):
        changes.append(
            changes[-1][3:] if n % 25 == 24 else rng.sample(variable_slots, 12)
        )
    return [
        " ".join(w + "x" * (i in slots) for i, w in enumerate(template))
        for slots in changes
    ]


def test_template_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = module._confirmed

    def spy_confirmed(pairs, sets, threshold):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, sets, threshold)

    monkeypatch.setattr(module, "_confirmed", spy_confirmed)
    texts = generate_template_variants(600)
    similarity = SimilarityConfig(3, 0.85)
    result_df = near_duplicates(create_documents_df(spark, texts), similarity)
    actual = collect_sorted(result_df, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == brute_force_clusters(texts, similarity)
    assert pair_counts[-1] < len(texts) and sum(pair_counts) < 50 * len(texts)


def test_threshold_is_inclusive_and_duplicate_ids_keep_one_row(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    rows += [(5, "c"), (5, "c"), (None, "c"), (None, "d"), (6, ""), (7, "")]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, TEXT_SCHEMA), SimilarityConfig(1, 0.85)
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    words = [f"w{n}" for n in range(8)]
    hashes, offsets = shingle_sets(
        pa.array([" ".join(words[:6]), " ".join(words[2:])]), 1
    )
    signature_pairs = [
        min_max_signatures(hashes, offsets[:-1], 32, seed) for seed in range(1_500)
    ]
    estimates = np.array([(a == b).mean() for a, b in signature_pairs])
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.var() < 0.5 * 0.5 / 64


def test_connected_components_has_no_duplicate_nodes_on_dense_graph(
    spark, cluster_like
):
    rng = random.Random(2)
    edges = [(n, rng.randrange(n)) for n in range(1, 40) for _ in range(6)]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(8)
    )
    assert sorted(components_df.collect()) == [(n, 0) for n in range(1, 40)]


def test_connected_components_handles_long_chains_and_hubs(spark, cluster_like):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, n) for n in range(1_000, 1_200)),
        (5_000, 5_001),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(4)
    )
    assert collect_as_map(components_df, "node", "root") == (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(1_001, 1_200), 2_000], 1_000)
        | {5_001: 5_000}
    )
