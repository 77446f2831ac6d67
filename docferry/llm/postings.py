"""A positional inverted index that supports exact phrase and proximity search.

The index is partitioned by document: each task sorts the postings of its own texts by term and
writes them as one segment. Building the index requires no shuffle, and even a term that makes up
a third of the corpus is spread across all segments. Only built-in Spark functions are used.

Searches never read the document text. Each term's offset in the phrase is subtracted from its
positions to align the posting lists, which are then intersected starting with the rarest term.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from docferry.filesystem import Location
from docferry.functions.arrays import let
from docferry.llm.rows import (
    LOCATOR,
    ensure_materialized,
    field,
    pack_with_locator,
    text_or_empty,
)
from docferry.plans.filters import isin_sorted, bloom_prefilter
from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize

DOCUMENT_KEY_COLUMNS = ("file", "row")
"""Columns that uniquely identify a document, even when ids are duplicated."""

MAX_PUSHDOWN_TERMS = 200

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
_POSTING_COLUMNS = ("term", *DOCUMENT_KEY_COLUMNS, "position")
_CANDIDATE_COLUMNS = ("phrase", *DOCUMENT_KEY_COLUMNS, "start")


class PositionalIndex(NamedTuple):
    postings: DataFrame
    """One row per word in the corpus, with its `term`, document key and zero-based `position`."""

    documents: DataFrame
    """One row per document with its `doc_id`, including documents that have no words."""

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> "PositionalIndex":
        """Load and union indexes built from different files, allowing incremental indexing."""
        index_dirs = [Location(spark, path) for path in dict.fromkeys(paths)]
        table_paths = (
            [(index_dir / name).path for index_dir in index_dirs]
            for name in cls._fields
        )
        return cls(
            *(spark.read.parquet(*parquet_paths) for parquet_paths in table_paths)
        )

    def lengths(self) -> DataFrame:
        """Return every document with its word count in `n_words`."""
        counts = self.postings.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            count("*").alias("n_words")
        )
        return self.documents.join(counts, list(DOCUMENT_KEY_COLUMNS), "left").fillna(
            0, ["n_words"]
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return one row per match: `phrase`, the document key and the word range [`start`, `end`).

        `phrases` must have a unique `phrase` column and a `terms` array. A match contains the terms
        in order, with at most `slop` other words between them in total. Only the shortest match is
        returned for each start position. A phrase with no terms matches nothing.

        The postings are scanned three times regardless of the number of phrases. Only postings for
        each phrase's two rarest terms and for candidate matches are shuffled. With few phrases,
        predicate pushdown limits the scan to the Parquet pages that contain their terms.
        """
        if slop < 0:
            raise ValueError(f"The slop must not be negative, as {slop} is")
        phrases = materialize(phrases.select("phrase", "terms"))
        index = self._lists_of(phrases)
        candidates = index._likely_starts(index._two_rarest(phrases), slop)
        with_terms = salted_join(
            candidates, phrases, ["phrase"], "inner", [*DOCUMENT_KEY_COLUMNS, "start"]
        )
        term_offsets = posexplode("terms").alias("offset", "term")
        probes = _build_probes(
            with_terms.select(
                *_CANDIDATE_COLUMNS, size("terms").alias("size"), term_offsets
            ),
            slop,
        )
        filtered_postings = bloom_prefilter(
            index.postings, probes, [*DOCUMENT_KEY_COLUMNS, "position"]
        )
        term_hits = sort_array(collect_list(struct("offset", "shift")))
        match_state = col("walk")
        return (
            probes.join(filtered_postings, list(_POSTING_COLUMNS), "left_semi")
            .groupBy(*_CANDIDATE_COLUMNS, "size")
            .agg(_match_terms_in_order(term_hits).alias("walk"))
            .filter(match_state["offset"] == col("size"))
            .select(
                *_CANDIDATE_COLUMNS,
                (col("start") + col("size") + match_state["shift"]).alias("end"),
            )
        )

    def _lists_of(self, phrases: DataFrame) -> "PositionalIndex":
        """Filter the postings to the phrases' terms if there are few enough to push down."""
        term_rows = (
            phrases.select(explode("terms")).distinct().take(MAX_PUSHDOWN_TERMS + 1)
        )
        if len(term_rows) > MAX_PUSHDOWN_TERMS:
            return self
        is_query_term = isin_sorted(col("term"), [term for (term,) in term_rows])
        return self._replace(postings=self.postings.filter(is_query_term))

    def _two_rarest(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's rarest `term`, its `offset` and the second rarest term as `next`.

        Phrases with a term that is missing from the index are dropped.
        """
        phrase_terms = phrases.select(
            "phrase", posexplode("terms").alias("offset", "term")
        )
        term_counts = materialize(
            bloom_prefilter(self.postings, phrase_terms, ["term"])
            .groupBy("term")
            .count()
        )
        term_stats = struct("count", "offset", "term")
        rarest = col("ranked")[0]
        return materialize(
            salted_join(
                phrase_terms, term_counts, ["term"], "left", ["phrase", "offset"]
            )
            .groupBy("phrase")
            .agg(sort_array(collect_list(term_stats)).alias("ranked"))
            .filter(rarest["count"].isNotNull())
            .select(
                "phrase",
                rarest["term"].alias("term"),
                rarest["offset"].alias("offset"),
                coalesce(get("ranked", 1), rarest).alias("next"),
            )
        )

    def _likely_starts(self, anchors: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions by intersecting the postings of the two rarest terms."""
        terms = anchors.select("term").union(anchors.select("next.term"))
        rare_postings = materialize(bloom_prefilter(self.postings, terms, ["term"]))
        anchor_postings = salted_join(
            rare_postings,
            anchors,
            ["term"],
            "inner",
            [*DOCUMENT_KEY_COLUMNS, "position"],
        )
        max_start = col("position") - col("offset")
        starts = anchor_postings.withColumn(
            "start", explode(sequence(max_start - slop, max_start))
        )
        next_terms = starts.filter(col("start") >= 0).select(
            *_CANDIDATE_COLUMNS, "next.offset", "next.term"
        )
        matched = _build_probes(next_terms, slop).join(
            rare_postings, list(_POSTING_COLUMNS), "left_semi"
        )
        return materialize(matched.select(*_CANDIDATE_COLUMNS).distinct())


def build_index(docs: DataFrame, path: str | None = None) -> PositionalIndex:
    """Build a positional index in a new directory at `path`, or in scratch storage for this run.

    Null and empty texts produce no postings, and duplicate rows are indexed as separate documents.
    Each task tokenizes one text at a time in memory, and the sort spills to disk.
    """
    rows = with_document_key(pack_with_locator(ensure_materialized(docs)))
    words = rows.select(
        *DOCUMENT_KEY_COLUMNS,
        posexplode(_extract_words(field("text"))).alias("position", "word"),
    )
    postings = words.select(
        _normalize_term(col("word")).alias("term"), *DOCUMENT_KEY_COLUMNS, "position"
    )
    documents = rows.select(*DOCUMENT_KEY_COLUMNS, field("doc_id").alias("doc_id"))
    index = PositionalIndex(postings.sortWithinPartitions("term"), documents)
    if path is None:
        return index._replace(postings=materialize(index.postings))
    for name, table in index._asdict().items():
        table.write.parquet((Location(docs.sparkSession, path) / name).path)
    return PositionalIndex.load(docs.sparkSession, path)


def with_document_key(rows: DataFrame) -> DataFrame:
    """Add the `DOCUMENT_KEY_COLUMNS`, derived from each row's locator."""
    locator = col(LOCATOR)
    return rows.withColumns({"file": xxhash64(locator["file"]), "row": locator["row"]})


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return transform(_extract_words(text), _normalize_term)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each word span with `replacement` in linear time. `spans` must be sorted ascending.

    Text outside the spans is preserved, including adjacent whitespace and punctuation.
    """

    def build_segments(separators: Column, tokens: Column) -> Column:
        def build_segment(start: Column, end: Column) -> Column:
            return concat(
                separators[start],
                array_join(F.slice(tokens, start + 1, end - start), ""),
            )

        starts = array_prepend(spans["end"], 0)
        return zip_with(
            starts, array_append(spans["start"], size(tokens)), build_segment
        )

    def extract_retained_segments(separators: Column) -> Column:
        trailing_separators = F.slice(separators, 2, size(separators))
        tokens = zip_with(
            _extract_words(text),
            trailing_separators,
            lambda word, sep: concat(word, sep),
        )
        return let(
            tokens, lambda bound_tokens: build_segments(separators, bound_tokens)
        )

    return array_join(
        let(split(text, _WORD_PATTERN), extract_retained_segments), replacement
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    # `lower` is much faster than `translate`, but it would also lowercase non-ASCII letters.
    is_ascii = length(word) == octet_length(word)
    ascii_lowered = translate(word, ascii_uppercase, ascii_lowercase)
    return (
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), ascii_lowered)
        .otherwise(word)
    )


def _build_probes(candidate_terms: DataFrame, slop: int) -> DataFrame:
    """Explode each term into one row per `shift` allowed by `slop`, with its `position`."""
    shifted = candidate_terms.withColumn("shift", explode(sequence(lit(0), lit(slop))))
    return shifted.withColumn("position", col("start") + col("offset") + col("shift"))


def _match_terms_in_order(term_hits: Column) -> Column:
    """Greedily match terms in order, returning the number matched and the last term's shift."""

    def advance_match(state: Column, hit: Column) -> Column:
        is_in_order = when(state["offset"] == 0, hit["shift"] == 0).otherwise(
            hit["shift"] >= state["shift"]
        )
        next_state = struct(
            (hit["offset"] + 1).alias("offset"), hit["shift"].alias("shift")
        )
        return when(
            (hit["offset"] == state["offset"]) & is_in_order, next_state
        ).otherwise(state)

    return aggregate(
        term_hits, struct(lit(0).alias("offset"), lit(0).alias("shift")), advance_match
    )
