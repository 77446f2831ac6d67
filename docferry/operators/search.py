"""Full-text search over all string values of JSON documents."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    octet_length,
)

from docferry.functions.parsing import is_valid_json
from docferry.functions.words import (
    may_contain_term,
    normal_term,
    count_occurrences,
    searchable_text,
)
from docferry.operators.collections import collection_filter
from docferry.plans.once import with_column_no_inline
from docferry.plans.scratch import materialize
from docferry.plans.windows import row_number, sliced_window

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75

_OPERATORS = {"AND": "&", "OR": "|", "NOT": "!"}


class Search:
    """A boolean query matching documents that contain a term from each clause and no excluded term."""

    def __init__(self, clauses: Sequence[Sequence[str]], excluded: Sequence[str] = ()):
        if not clauses or not all(clauses):
            raise ValueError(
                "A search needs at least one wanted term, and one in every clause"
            )
        self.clauses = [list(map(normal_term, clause)) for clause in clauses]
        self.excluded = list(map(normal_term, excluded))
        self.wanted = list(
            dict.fromkeys(term for clause in self.clauses for term in clause)
        )
        self.terms = list(dict.fromkeys([*self.wanted, *self.excluded]))

    @classmethod
    def of(cls, text: str) -> "Search":
        """Parse a query string such as `certified freight OR tools "cold chain" -retired NOT broken`.

        `OR` applies to its two adjacent terms. Parentheses and operators with a missing operand
        raise `ValueError`.
        """
        clauses: list[list[str]] = []
        excluded: list[str] = []
        if re.search(r'[()"]', re.sub(r'"[^"]*"', "", text)):
            raise ValueError(
                f"A search takes no brackets and no unpaired quotation mark: {text!r}"
            )
        tokens = re.findall(r'-?"[^"]*"|\S+', text)
        token_types = "".join(
            _OPERATORS.get(t, "-" if t.startswith("-") else "t") for t in tokens
        )
        if not re.fullmatch(r"(?!&)(&?(t(\|t)*|!t|-))*", token_types):
            raise ValueError(
                f"Each AND, OR and NOT needs its terms, and OR wanted ones: {text!r}"
            )
        for prev_token, token in zip(["", *tokens], tokens):
            if token.startswith("-") or prev_token == "NOT":
                excluded.append(token)
            elif token in _OPERATORS:
                continue
            elif prev_token == "OR":
                clauses[-1].append(token)
            else:
                clauses.append([token])
        return cls(clauses, excluded)

    def hits(self, term: str) -> Column:
        """Return the term frequency from the `hits` column added by `_add_term_counts`."""
        return col("hits")[self.terms.index(term)]

    def matches(self) -> Column:
        condition = lit(True)
        for clause in self.clauses:
            condition &= reduce(or_, (self.hits(term) > 0 for term in clause))
        for term in self.excluded:
            condition &= self.hits(term) == 0
        return condition


def word_query(
    docs: DataFrame, search: Search, collection: str | None = None
) -> DataFrame:
    """Return each matching document's `uri` and `n_hits`, the total occurrences of included terms."""
    candidates_df = collection_filter(docs, collection)
    for clause in search.clauses:
        candidates_df = candidates_df.filter(_may_contain_any(clause))
    n_hits = reduce(add, map(search.hits, search.wanted))
    matches_df = _add_term_counts(candidates_df, search).filter(search.matches())
    return matches_df.select("uri", n_hits.alias("n_hits"))


def ranked_search(
    docs: DataFrame, search: Search, collection: str | None = None
) -> DataFrame:
    """Return all matching documents with their BM25 `score` and `rank_no` (1 is the best match).

    Rare terms score higher than common ones, and hits in short documents score higher than hits in
    long ones. Length is measured in bytes so that only candidate documents need to be tokenized.
    """
    corpus_df = collection_filter(docs, collection)
    doc_length = octet_length("content").alias("length")
    term_counts_df = materialize(
        _add_term_counts(
            corpus_df.filter(_may_contain_any(search.wanted)), search
        ).select("uri", "hits", doc_length)
    )
    n_docs, avg_doc_length = corpus_df.agg(count("*"), avg(doc_length)).first()
    doc_freqs = term_counts_df.agg(
        *(count_if(search.hits(term) > 0) for term in search.wanted)
    ).first()

    relative_length = col("length") / (avg_doc_length or 1)
    length_norm = BM25_SATURATION * (
        1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * relative_length
    )
    score = lit(0.0)
    for term, doc_freq in zip(search.wanted, doc_freqs):
        idf = log1p(lit((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)))
        score += (
            idf
            * search.hits(term)
            * (BM25_SATURATION + 1)
            / (search.hits(term) + length_norm)
        )

    scored_df = term_counts_df.filter(search.matches()).select(
        "uri", (-F.round(score, 6)).alias("cost")
    )
    ranked_df = sliced_window(scored_df, [], ["cost", "uri"], rank_no=row_number())
    return (
        ranked_df.join(corpus_df, "uri")
        .select("rank_no", "uri", (-col("cost")).alias("score"), "content")
        .orderBy("rank_no")
    )


def _may_contain_any(terms: Sequence[str]) -> Column:
    return reduce(or_, (may_contain_term(col("content"), term) for term in terms))


def _add_term_counts(docs: DataFrame, search: Search) -> DataFrame:
    """Filter to valid JSON documents and add `hits`, an array with the count of each search term."""
    valid_df = docs.filter(is_valid_json("content"))
    tokenized_df = with_column_no_inline(
        valid_df, "words", searchable_text(col("content"))
    )
    term_counts = array(
        *(count_occurrences(col("words"), term) for term in search.terms)
    )
    return with_column_no_inline(tokenized_df, "hits", term_counts)
