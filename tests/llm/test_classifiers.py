import math
import random
import re
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docferry.llm import crf, toxicity
from docferry.llm.labels import is_held_out, sample_labelled_documents
from docferry.llm.quality import QualityModel, fit_quality, score_quality
from docferry.llm.toxicity import (
    ToxicityTagger,
    drop_toxic,
    feature_hashes,
    fit_tagger,
    fit_tagger_from_texts,
    fit_toxicity,
    score_toxicity,
    tokenize,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_words,
    create_documents_df,
    generate_prose,
)
from tests.support import collect_as_map, create_df, collect_sorted

# Made-up words that stand in for toxic terms.
TOXIC_WORDS = ["zorgle", "blaxtwit", "grümph", "snivvet"]
LABEL_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(rng):
    words = generate_words(rng, 40)
    repetitive_text = " ".join(word for word in words[:5] for _ in range(8))
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), repetitive_text])


def brute_force_marginals(scores, transitions):
    paths = np.array(list(product((0, 1), repeat=len(scores))))
    transition_scores = [
        sum(transitions[a, b] for a, b in pairwise(path)) for path in paths
    ]
    weights = np.exp(paths @ scores + transition_scores)
    return weights @ paths / weights.sum()


def logistic(value):
    return 1 / (1 + math.exp(-value))


def test_quality_scores_match_brute_force():
    def extract_features(line):
        encoded, words = line.encode(), line.split()
        char_classes = [
            rb"[a-z]",
            rb"[A-Z]",
            rb"\d",
            rb"\s",
            rb"""[.,;:'"()-]""",
            rb"[!?]",
        ]
        char_classes += [rb"[#$%&*+/<=>@[\\\]^_`{|}~]", rb"[\x80-\xff]"]
        return [
            *(
                math.sqrt(len(re.findall(pattern, encoded)) / len(encoded))
                for pattern in char_classes
            ),
            sum(a == b for a, b in pairwise(words)) / len(words),
            1 - len(set(words)) / len(words),
            sum(not any(map(str.isalpha, word)) for word in words) / len(words),
            math.log(len(encoded)) / 8,
            math.log(len(encoded) / len(words)) / 2,
            line[-1] in ".!?\"')",
        ]

    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    model = QualityModel(
        np_rng.normal(0, 0.5, 43), np_rng.normal(0, 1, (2, 2)), np.array([-1, 3])
    )
    line_factories = [
        lambda: generate_prose(rng, 9),
        lambda: generate_low_quality_text(rng),
        lambda: " ",
        lambda: " 12 (3)? ",
    ]
    texts = [
        "\n".join(["First", *(rng.choice(line_factories)() for _ in range(n))])
        for n in range(9)
    ]
    for text, result in zip(texts, model.assess(pa.array(texts)).to_pylist()):
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        padded = list(map(extract_features, [lines[0], *lines, lines[-1]]))
        context_features = [
            [1, *current, *before, *after]
            for before, current, after in zip(padded, padded[1:], padded[2:])
        ]
        good_probs = brute_force_marginals(
            context_features @ model.weights, model.transitions
        )
        expected_share = np.average(
            good_probs, weights=[len(line.encode()) for line in lines]
        )
        assert result["good_share"] == pytest.approx(expected_share)
        assert result["score"] == pytest.approx(logistic(3 * expected_share - 1))


def test_toxicity_scores_match_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "PASSAGE_TOKENS", 3)
    rng = random.Random(2)
    np_rng = np.random.default_rng(2)
    words = ["zorgle", "zorgles", "grümph", "a", "7"]
    hashes = feature_hashes(pa.array(words))
    assert list(hashes[:, 0] == hashes[:, 1]) == [0, 1, 1, 1, 1, 0, 0, 0, 0]
    known_hashes = np.unique(hashes)[::2]
    weights = np_rng.normal(0, 1, len(known_hashes))
    transitions = np_rng.normal(0, 1, (2, 2))
    tagger = ToxicityTagger(known_hashes, weights, 0.1, transitions, (-1.0, 2.0))

    def sum_weights(word, feature_rows):
        word_hashes = hashes[feature_rows, words.index(word)] if word else []
        return sum(
            dict(zip(known_hashes, weights)).get(feature, 0) for feature in word_hashes
        )

    sequences = [rng.choices(words, k=n) for n in range(1, 10)]
    results = tagger.assess(
        pa.array(", ".join(tokens).title() for tokens in sequences)
    ).to_pylist()
    for tokens, result in zip(sequences, results):
        scores = [
            0.1
            + sum_weights(current, slice(-2))
            + sum_weights(before, [-2])
            + sum_weights(after, [-1])
            for before, current, after in zip(
                [None, *tokens], tokens, [*tokens[1:], None]
            )
        ]
        toxic_probs = brute_force_marginals(scores, transitions)
        surprisals = [-math.log(1 - min(p, 0.999)) * (p >= 0.5) for p in toxic_probs]
        max_window_sum = max(sum(surprisals[i : i + 3]) for i in range(len(tokens)))
        assert result["score"] == pytest.approx(
            max(toxic_probs) * logistic(2 * math.log1p(max_window_sum) - 1)
        )
        spans = (
            ", ".join(tokens)[span["start"] : span["end"]] for span in result["spans"]
        )
        assert ", ".join(spans) == ", ".join(
            t for t, p in zip(tokens, toxic_probs) if p >= 0.5
        )


def test_classifiers_learn_from_signal_late_in_long_texts(spark):
    rng = random.Random(13)

    def add_long_prefix(text):
        prefix = generate_prose(rng, 1_000)
        assert len(prefix) > 8_000
        return f"{prefix}\n{text}"

    def generate_low_quality_toxic_doc():
        return add_long_prefix(
            "\n".join(
                f"{generate_low_quality_text(rng)} {rng.choice(TOXIC_WORDS)}"
                for _ in range(30)
            )
        )

    texts = [
        (
            add_long_prefix(generate_prose(rng, 1_200))
            if n % 4
            else generate_low_quality_toxic_doc()
        )
        for n in range(40)
    ]
    labels = create_df(spark, [(n, int(n % 4 > 0)) for n in range(40)], LABEL_SCHEMA)
    docs = create_documents_df(spark, texts)
    eval_texts = pa.array([generate_low_quality_toxic_doc(), add_long_prefix("")])
    quality_results = fit_quality(docs, labels, "label").assess(eval_texts)
    toxicity_results = fit_toxicity(
        docs, labels.withColumn("toxic", 1 - col("label"))
    ).assess(eval_texts)
    assert list(quality_results.field("score").to_numpy() >= 0.5) == [False, True]
    assert list(toxicity_results.field("score").to_numpy() >= 0.5) == [True, False]


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 1, 8, 8, 13, 22])
    scores = rng.normal(0, 2, 22)
    transitions = rng.normal(0, 1, (2, 2))
    labels = rng.integers(0, 2, 22)

    def count_transitions(path):
        transition_ids = np.int64([2 * a + b for a, b in pairwise(path)])
        return np.bincount(transition_ids, minlength=4).reshape(2, 2)

    expected_marginals = []
    expected_transition_grad = np.zeros((2, 2))
    for start, stop in pairwise(bounds):
        paths = np.array(list(product((0, 1), repeat=stop - start)))
        transition_counts = np.array(list(map(count_transitions, paths)))
        weights = np.exp(
            paths @ scores[start:stop]
            + (transition_counts * transitions).sum(axis=(1, 2))
        )
        expected_marginals += list(weights @ paths / weights.sum())
        expected_transition_grad += count_transitions(labels[start:stop]) - np.average(
            transition_counts, 0, weights
        )
    assert crf.marginals(scores, bounds, transitions) == pytest.approx(
        expected_marginals
    )
    gradients = crf.compute_gradients(scores, bounds, transitions, labels)
    assert gradients[0] == pytest.approx(labels - expected_marginals)
    assert gradients[1] == pytest.approx(expected_transition_grad)


def test_crf_does_not_overflow_on_long_sequence_with_extreme_scores():
    scores = np.where(np.arange(500_000) % 1_000 < 500, 400.0, -400.0)
    marginals = crf.marginals(
        scores, np.array([0, len(scores)]), np.array([[4.0, -4.0], [-4.0, 4.0]])
    )
    assert (marginals.round() == (scores > 0)).all()


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    labels = [(n, n % 2) for n in range(40)] + [
        (40, None),
        (41, 2),
        (None, 1),
        (999, 0),
    ]
    docs, labels = create_documents_df(spark, ["t"] * 50), create_df(
        spark, labels, LABEL_SCHEMA
    )
    sample = sample_labelled_documents(docs, labels, "label", 100)
    assert collect_as_map(sample.groupBy("label").count(), "label", "count") == {
        True: 20,
        False: 20,
    }
    assert sample_labelled_documents(docs, labels, "label", 3).count() <= 6
    held_out_ids = {row.doc_id for row in labels.filter(is_held_out()).collect()}
    assert held_out_ids == {
        n for n in [*range(42), 999] if zlib.crc32(b"%d" % n) % 5 == 0
    }


def test_sample_keeps_one_text_for_skewed_doc_id(spark, cluster_like):
    rows = [(1, f"copy {n:03}") for n in range(500)] + [
        (1, None),
        (2, "alone"),
        (3, None),
    ]
    labels = create_df(spark, [(1, 1), (2, 1), (3, 0)], LABEL_SCHEMA)
    sample = sample_labelled_documents(
        create_df(spark, rows, TEXT_SCHEMA).repartition(4), labels, "label", 2
    )
    assert collect_sorted(sample, "text", "label") == [
        ("", False),
        ("alone", True),
        ("copy 499", True),
    ]


def test_quality_model_learns_labels_and_reports_bad_lines(spark):
    rng = random.Random(10)

    def generate_low_quality_doc():
        return "\n".join(
            rng.sample(
                [
                    generate_prose(rng, 10),
                    generate_low_quality_text(rng),
                    generate_low_quality_text(rng),
                ],
                3,
            )
        )

    texts = [
        generate_prose(rng, 90) if n % 4 else generate_low_quality_doc()
        for n in range(400)
    ]
    labels = create_df(spark, [(n, int(n % 4 > 0)) for n in range(300)], LABEL_SCHEMA)
    model = fit_quality(create_documents_df(spark, texts), labels, "label")

    mostly_good_text = f"{generate_prose(rng, 10)}\n\n{generate_low_quality_text(rng)}\n{generate_prose(rng, 20_000)}"
    eval_texts = [*texts[300:], mostly_good_text, *EDGE_CASE_TEXTS]
    rows = (
        score_quality(create_documents_df(spark, eval_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.3 for row in rows[:100]] == [n % 4 > 0 for n in range(100)]
    assert rows[100].bad_lines == [2] and rows[100].score > 0.9
    assert [(row.score, row.n_lines) for row in rows[101:104]] == [(0.0, 0)] * 3
    assert all(0 <= row.score <= 1 for row in rows)


def test_toxic_spans_are_learned_from_document_labels(spark):
    rng = random.Random(11)

    def generate_toxic_text(n_words):
        words = generate_prose(rng, n_words).split(" ")
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        return " ".join(words)

    texts = [
        generate_prose(rng, 60) if n % 5 else generate_toxic_text(60)
        for n in range(500)
    ]
    labels = create_df(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA)
    tagger = fit_toxicity(create_documents_df(spark, texts), labels, "label")

    unicode_text = "\U0001f600é “ZORGLE grümph”, vélo snivvet"
    eval_texts = [
        *texts[400:],
        unicode_text,
        generate_toxic_text(50_000),
        generate_prose(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = create_documents_df(spark, eval_texts)
    rows = score_toxicity(docs, tagger).orderBy("doc_id").collect()
    expected_toxic = (
        [n % 5 == 0 for n in range(100)]
        + [True, True, False]
        + [False] * len(EDGE_CASE_TEXTS)
    )
    assert [row.score >= 0.5 for row in rows] == expected_toxic
    assert [unicode_text[start:end] for start, end, _ in rows[100].spans] == [
        "ZORGLE grümph",
        "snivvet",
    ]
    assert [row.score for row in rows[103:106]] == [0.0] * 3
    assert drop_toxic(docs, tagger).count() == expected_toxic.count(False)


def test_flags_rare_toxic_variants_but_not_single_hit_in_long_clean_text(spark):
    rng = random.Random(12)
    common_variants = ["zorgles", "zorgled", "zorglish"]
    rare_variants = [f"zorg{c}{c}" for c in "bcdfghkm"]

    def generate_text(n_words, *toxic_words):
        return f"{generate_prose(rng, n_words // 2)} {' '.join(toxic_words)} {generate_prose(rng, n_words // 2)}"

    toxic_texts = [generate_text(60, *common_variants) for _ in range(6)]
    toxic_texts += [
        generate_text(60, variant, *2 * [common_variants[n % 3]])
        for n, variant in enumerate(rare_variants)
    ]
    clean_texts = [generate_text(60) for _ in range(200)] + [
        generate_text(2_000, variant) for variant in common_variants
    ]
    labels = create_df(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)), LABEL_SCHEMA
    )
    tagger = fit_toxicity(
        create_documents_df(spark, toxic_texts + clean_texts), labels, "label"
    )

    eval_texts = [
        generate_text(60, *rare_variants[:3]),
        generate_text(3_000, common_variants[0]),
        generate_text(60),
    ]
    results = tagger.assess(pa.array(eval_texts)).to_pylist()
    assert [(row["score"] >= 0.5, len(row["spans"])) for row in results] == [
        (True, 1),
        (False, 1),
        (False, 0),
    ]


def test_token_toxicity_depends_on_context(spark):
    phrases = [(["you", "rotten", "egg", "there"], [False, True, True, False])] * 30
    phrases += [(["you", "boil", "egg", "there"], [False] * 4)] * 30 + [
        (None, None),
        (["a"], []),
    ]
    tagger = fit_tagger(
        create_df(spark, phrases, "tokens array<string>, tags array<boolean>")
    )
    results = tagger.assess(
        pa.array(["you rotten egg there", "you boil egg there"])
    ).to_pylist()
    assert [[(s["start"], s["end"]) for s in row["spans"]] for row in results] == [
        [(4, 14)],
        [],
    ]


def test_toxicity_is_robust_to_near_duplicate_training_texts_and_padding():
    rng = random.Random(14)
    clean_text = generate_prose(rng, 100)
    toxic_texts = [
        f"{generate_prose(rng, 30)} zorgle {generate_prose(rng, 30)}" for _ in range(20)
    ]
    toxic_texts += [f"{clean_text} zorgle {n}" for n in range(300)]
    texts = toxic_texts + [generate_prose(rng, 60) for _ in range(200)]
    tagger = fit_tagger_from_texts(
        pa.array(texts), np.arange(len(texts)) < len(toxic_texts)
    )
    padded_text = (
        f"{generate_prose(rng, 20_000)} {toxic_texts[0]} {generate_prose(rng, 20_000)}"
    )
    scores = (
        tagger.assess(pa.array([clean_text, toxic_texts[0], padded_text]))
        .field("score")
        .to_pylist()
    )
    assert scores[0] < 0.1 and 0.5 < scores[1] == pytest.approx(scores[2])


def test_tokens_do_not_span_text_boundaries():
    words = tokenize(pa.array(["ab", "", "Cd—e_f", "ab"])).words
    assert words.distinct.take(words.codes).to_pylist() == ["ab", "cd", "e", "f", "ab"]
    assert list(words.bounds) == [0, 1, 1, 4, 5]


def test_empty_labels_give_zero_toxicity_and_neutral_quality(spark):
    docs = create_documents_df(spark, ["some words", None])
    labels = create_df(spark, [], LABEL_SCHEMA)
    toxicity_df = score_toxicity(docs, fit_toxicity(docs, labels, "label"))
    assert toxicity_df.agg(F.max("score")).first()[0] < 1e-9
    quality_df = score_quality(docs, fit_quality(docs, labels, "label"))
    assert collect_as_map(quality_df, "doc_id", "score") == {0: 0.5, 1: 0.0}
