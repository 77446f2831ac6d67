"""Test phrase search and decontamination against a brute-force scan of every text position."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from docferry.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    find_contamination,
    compute_item_leakage,
    redact_contamination,
)
from docferry.llm.postings import PositionalIndex, build_index
from docferry.llm.queries import benchmark_contamination
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import (
    to_multiset,
    create_df,
    get_executed_plan,
    read_rows,
    count_scanned_rows,
    collect_sorted,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_match_end(
    words: list[str], start: int, phrase: tuple, slop: int
) -> int | None:
    n_matched = 0
    for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
        n_matched += word == phrase[n_matched]
        if n_matched == len(phrase):
            return pos + 1
    return None


def expected_overlaps(
    texts: list, items: list[tuple], window: int, slop: int
) -> list[tuple]:
    """Return the word count, matched word positions and matching item IDs for each text."""
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for pos in range(max(len(words) - window + 1, 1) if words else 0):
            phrases_by_first_word[words[pos]].add(
                (item_id, tuple(words[pos : pos + window]))
            )
    results = []
    for words in map(terms, texts):
        hit_positions, item_ids = set(), set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if end := find_match_end(words, start, phrase, slop):
                    hit_positions.update(range(start, end))
                    item_ids.add(item_id)
        results.append((len(words), hit_positions, item_ids))
    return results


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (5, 2)])
def test_contamination_matches_brute_force(spark, cluster_like, window, slop):
    rng = random.Random(window)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "b", "c", "É", "é", "Éa", "ÉA", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    texts = (
        [generate_text(rng.randrange(60)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["a " * 300]
    )
    items = [(n % 9, generate_text(rng.randrange(3, 9))) for n in range(12)]
    items += [
        (20, None),
        (21, "!?"),
        (22, "ONE"),
        (None, "two words"),
        (23, "a " * 8),
        items[0],
    ]
    result = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, items, BENCHMARK_SCHEMA),
        window,
        slop,
    )
    expected = expected_overlaps(texts, items, window, slop)
    for row, (n_words, hit_positions, item_ids) in zip(
        sorted(result.collect()), expected, strict=True
    ):
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        assert (row.n_words, row.n_hit, row.contaminated) == (
            n_words,
            len(hit_positions),
            bool(hit_positions),
        )
        assert set(row.item_ids) == item_ids and len(row.item_ids) == len(item_ids)


def test_persisted_index_supports_phrase_and_proximity_search(spark, target):
    build_index(
        create_documents_df(
            spark, ["The red old fox. The red fox!", "fox red the", None]
        ),
        target,
    )
    index = PositionalIndex.load(spark, target)
    phrases = [(1, ["the", "red", "fox"]), (2, ["red", "hen"]), (3, []), (4, None)]
    phrases = create_df(spark, phrases, "phrase int, terms array<string>")
    assert collect_sorted(index.search(phrases), "phrase", "start", "end") == [
        (1, 4, 7)
    ]
    assert collect_sorted(index.search(phrases, slop=1), "start", "end") == [
        (0, 4),
        (4, 7),
    ]
    report = compute_benchmark_overlap(index, create_df(spark, [], BENCHMARK_SCHEMA))
    assert collect_sorted(report, "doc_id", "n_words", "n_hit") == [
        (0, 7, 0),
        (1, 3, 0),
        (2, 0, 0),
    ]


def test_indexes_from_multiple_batches_are_searched_together(spark, target):
    batches = {
        f"{target}/1": ["one two", "one x"],
        f"{target}/2": ["two", "x two, one two"],
    }
    for path, texts in batches.items():
        build_index(create_documents_df(spark, texts), path)
    index = PositionalIndex.load(spark, *batches)
    report = compute_benchmark_overlap(
        index, create_df(spark, [(1, "one two")], BENCHMARK_SCHEMA)
    )
    assert collect_sorted(report, "n_words", "n_hit") == [
        (1, 0),
        (2, 0),
        (2, 2),
        (4, 2),
    ]


def test_single_phrase_search_prunes_unrelated_posting_lists(spark):
    text_expr = "array_join(transform(sequence(0, 999), n -> concat('w', 1000 * id + n)), ' ') AS text"
    index = build_index(
        spark.range(1_000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    )
    phrase_df = create_df(
        spark, [(1, ["w7005", "w7006"])], "phrase int, terms array<string>"
    )
    matches = []
    n_scanned = count_scanned_rows(
        spark,
        lambda: matches.extend(collect_sorted(index.search(phrase_df), "row", "start")),
    )
    assert matches == [(7, 5)] and n_scanned < 1_000_000 / 4


def test_only_contaminated_rows_are_dropped(spark):
    docs = create_documents_df(spark, ["x One two y", "two one", None, "x One two y"])
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, "one, two")], BENCHMARK_SCHEMA)
    )
    assert collect_sorted(clean_df) == [(1, "two one"), (2, None)]


def test_only_contaminated_spans_are_redacted(spark, cluster_like):
    expected = {
        '"One, two!" 😀 x\none two one two.': ('"#!" 😀 x\n#.', 6),
        "one two": ("#", 2),
        "É one two x " * 20_000: ("É # x " * 20_000, 40_000),
        " two one ": (" two one ", 0),
        "": ("", 0),
        None: (None, 0),
    }
    texts = [*expected, "one two"]
    docs = create_df(
        spark, [(None, text, 7) for text in texts], "doc_id int, text string, spans int"
    )
    redacted_df = redact_contamination(
        docs, create_df(spark, [(1, "one two")], BENCHMARK_SCHEMA), replacement="#"
    )
    assert redacted_df.columns == [
        "doc_id",
        "text",
        "spans",
        "n_hit",
    ] and "Python" not in get_executed_plan(redacted_df)
    assert to_multiset(
        collect_sorted(redacted_df, "text", "n_hit", "spans")
    ) == to_multiset((*expected[t], 7) for t in texts)


def test_reports_leakage_per_benchmark_item(spark):
    index = build_index(
        create_documents_df(spark, ["a b c a b", "a b", "a b", "x y", None])
    )
    items = [(1, "a b c d"), (1, "a b"), (2, "y x"), (3, None), (None, "X")]
    report = compute_item_leakage(
        index, create_df(spark, items, BENCHMARK_SCHEMA), window=2
    )
    assert collect_sorted(report) == [
        (1, 3, 2, 3),
        (2, 1, 0, 0),
        (3, 0, 0, 0),
        (None, 1, 1, 1),
    ]


def test_report_matches_brute_force_on_sample_tables(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = []
    for doc, (n_words, hit_positions, item_ids) in zip(
        docs, expected_overlaps([doc["text"] for doc in docs], items, 10, 0)
    ):
        item_ids_digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                item_ids_digest,
                bool(hit_positions),
            )
        )
    report = benchmark_contamination(spark, sample_dir)
    assert to_multiset(report.collect()) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert "Python" not in get_executed_plan(report)
