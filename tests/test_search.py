import json
import math
import re

import pytest

from docferry.operators.search import Search, ranked_search, word_query
from docferry.queries import documents as queries
from tests.support import collect_as_map, documents, is_strict_json, read_rows


def iter_strings(value):
    if isinstance(value, str):
        yield value
    elif isinstance(value, list | dict):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_strings(child)


def hits(content: str, term: str) -> int:
    if not is_strict_json(content):
        return 0
    phrase = term.split()
    token_lists = (
        re.findall(r"[^\W_]+", text.lower())
        for text in iter_strings(json.loads(content))
    )
    return sum(
        tokens[n : n + len(phrase)] == phrase
        for tokens in token_lists
        for n in range(len(tokens))
    )


def test_parses_search_query(spark):
    search = Search.of('Cold OR "On-Site"  AND freight -"next day" -Überland')
    assert search.clauses == [["cold", "on site"], ["freight"]]
    assert search.excluded == ["next day", "überland"]
    for empty_query in ("", "-only", '"..."'):
        with pytest.raises(ValueError):
            Search.of(empty_query)


def test_parses_not_operator_and_rejects_invalid_syntax(spark):
    search = Search.of('freight AND NOT tools NOT "cold (chain)" not')
    assert (search.clauses, search.excluded) == (
        [["freight"], ["not"]],
        ["tools", "cold chain"],
    )
    for invalid_query in (
        "(certified freight) OR tools",
        "a OR",
        "a OR -b",
        "a NOT b OR c",
        'a "b',
    ):
        with pytest.raises(ValueError):
            Search.of(invalid_query)


def test_phrases_match_only_within_single_string_value(spark):
    bodies = {
        "twice": {"a": "cold\nCHAIN, cold-chain"},
        "split": ["cold", "chain"],
        "name": {"cold chain": 1},
        "longer": ["cold chains"],
    }
    matches_df = word_query(documents(spark, bodies), Search.of('"cold chain"'))
    assert collect_as_map(matches_df, "uri", "n_hits") == {"twice": 2}


def test_matches_non_ascii_terms(spark):
    bodies = {
        "escaped": ["ÜBERLAND"],
        "plain": '["überland 24h"]',
        "other": ["uberland"],
    }
    matches_df = word_query(documents(spark, bodies), Search.of("Überland"))
    assert collect_as_map(matches_df, "uri", "n_hits") == {"escaped": 1, "plain": 1}
    assert (
        word_query(
            documents(spark, {"d": ["İzmir"]}), Search.of("İZMİR OR İzmir")
        ).count()
        == 1
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ranking_matches_bm25_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bodies = {row["uri"]: row["content"] for row in read_rows(data_dir, "doc_store")}
    query_terms = ["certified", "freight", "on site"]
    all_terms = [*query_terms, "überland"]
    term_freqs = {
        uri: {term: hits(body, term) for term in all_terms}
        for uri, body in bodies.items()
    }
    doc_freqs = {
        t: sum(freqs[t] > 0 for freqs in term_freqs.values()) for t in query_terms
    }
    avg_doc_length = sum(len(body.encode()) for body in bodies.values()) / len(bodies)

    def bm25_score(uri):
        length_norm = 1.2 * (0.25 + 0.75 * len(bodies[uri].encode()) / avg_doc_length)
        idf = {
            t: math.log1p((len(bodies) - n + 0.5) / (n + 0.5))
            for t, n in doc_freqs.items()
        }
        return sum(
            idf[t] * term_freqs[uri][t] * 2.2 / (term_freqs[uri][t] + length_norm)
            for t in query_terms
        )

    matching_uris = [
        uri
        for uri, freqs in term_freqs.items()
        if freqs["certified"]
        and (freqs["freight"] or freqs["on site"])
        and not freqs["überland"]
    ]
    expected = sorted(matching_uris, key=lambda uri: (-round(bm25_score(uri), 6), uri))
    ranked = queries.ranked_document_search(spark, data_dir).collect()
    assert expected and [(row.rank_no, row.uri) for row in ranked] == list(
        enumerate(expected, 1)
    )
    assert [row.score for row in ranked] == pytest.approx(
        list(map(bm25_score, expected)), abs=1e-6
    )
    assert all(row.content == bodies[row.uri] for row in ranked)


def test_ranked_search_handles_empty_collection(spark):
    assert (
        ranked_search(documents(spark, {"a": ["x"]}), Search.of("x"), "other").collect()
        == []
    )
