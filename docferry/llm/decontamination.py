"""Detect benchmark contamination in training documents using a positional inverted index.

Each sliding window of `window` words in a benchmark item is run as a phrase query. Only built-in
Spark functions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
)

from docferry.functions.columns import digest
from docferry.llm.postings import (
    DOCUMENT_KEY_COLUMNS,
    PositionalIndex,
    build_index,
    extract_terms,
    with_document_key,
    replace_spans,
)
from docferry.llm.rows import (
    DOC,
    ensure_materialized,
    field,
    pack_with_locator,
    unpack_rows,
)
from docferry.plans.filters import excluding, bloom_prefilter
from docferry.plans.joins import salted_join
from docferry.plans.once import with_column_no_inline
from docferry.plans.scratch import materialize, materialize_and_cleanup

WINDOW_WORDS = 10

_PHRASE_BYTES = 16
_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "contaminated")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` to every row.

    `benchmark` must have `item_id` and `text` columns. See `compute_benchmark_overlap` for the
    output columns. A null or empty text has no words and is clean. If the benchmark is empty, all
    documents are clean.
    """
    materialized_docs = ensure_materialized(docs)
    report = materialize_and_cleanup(
        lambda: compute_benchmark_overlap(
            build_index(materialized_docs), benchmark, window, slop
        ).drop("doc_id")
    )
    return unpack_rows(
        with_document_key(pack_with_locator(materialized_docs)).join(
            report, list(DOCUMENT_KEY_COLUMNS)
        ),
        *_RESULT_COLUMNS,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark passage, leaving all columns unchanged."""
    materialized_docs = ensure_materialized(docs)

    def find_contaminated_keys() -> DataFrame:
        phrases = (
            _build_benchmark_windows(benchmark, window)
            .drop("item")
            .dropDuplicates(["phrase"])
        )
        return (
            build_index(materialized_docs)
            .search(phrases, slop)
            .select(*DOCUMENT_KEY_COLUMNS)
            .distinct()
        )

    keyed_docs = with_document_key(pack_with_locator(materialized_docs))
    return unpack_rows(
        excluding(
            keyed_docs,
            materialize_and_cleanup(find_contaminated_keys),
            DOCUMENT_KEY_COLUMNS,
        )
    )


def redact_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    replacement: str = "[removed]",
) -> DataFrame:
    """Replace each benchmark passage with `replacement` and add the redacted word count as `n_hit`.

    This avoids dropping a long document that quotes a single item. All other characters and
    columns are unchanged, and duplicate rows are preserved. Clean rows, including those with null
    or empty text, are rarely shuffled. If `replacement` contains no words, the words on either
    side become adjacent and may form a new match.
    """
    materialized_docs = ensure_materialized(docs)

    def find_match_spans() -> DataFrame:
        phrases = (
            _build_benchmark_windows(benchmark, window)
            .drop("item")
            .dropDuplicates(["phrase"])
        )
        return _merge_match_spans(build_index(materialized_docs).search(phrases, slop))

    keyed_docs = with_document_key(pack_with_locator(materialized_docs))
    match_spans = materialize_and_cleanup(find_match_spans)
    redacted_text = replace_spans(field("text"), col("spans"), replacement)
    redacted_docs = bloom_prefilter(keyed_docs, match_spans, DOCUMENT_KEY_COLUMNS).join(
        match_spans, list(DOCUMENT_KEY_COLUMNS)
    )
    redacted_docs = redacted_docs.withColumn(
        DOC, col(DOC).withField("text", redacted_text)
    )
    clean_docs = excluding(
        keyed_docs, match_spans.select(*DOCUMENT_KEY_COLUMNS), DOCUMENT_KEY_COLUMNS
    ).withColumn("n_hit", lit(0))
    return unpack_rows(redacted_docs, "n_hit").union(unpack_rows(clean_docs, "n_hit"))


def compute_item_leakage(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each benchmark item's leakage into the corpus, to decide which are still usable.

    Returns one row per `item_id` with `n_windows` (distinct windows), `n_leaked` (windows found in
    the corpus) and `n_docs` (documents containing any of them). Rows with the same id, including
    null, form one item, and an item without words gets zero counts. Matching documents are only
    counted, never collected into a list.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window))
    matches = index.search(windows.drop("item").dropDuplicates(["phrase"]), slop)
    phrase_docs = materialize(
        matches.select("phrase", *DOCUMENT_KEY_COLUMNS).distinct()
    )
    item_phrases = windows.drop("terms")
    leaked_phrases = salted_join(
        item_phrases,
        phrase_docs.select("phrase").distinct(),
        ["phrase"],
        "inner",
        ["item"],
    )
    item_docs = (
        salted_join(
            phrase_docs, item_phrases, ["phrase"], "inner", DOCUMENT_KEY_COLUMNS
        )
        .drop("phrase")
        .distinct()
    )
    rows_by_metric = {
        "n_windows": item_phrases,
        "n_leaked": leaked_phrases,
        "n_docs": item_docs,
    }
    tagged_items = benchmark.select(
        struct("item_id").alias("item"), lit("").alias("counts")
    )
    for metric, rows in rows_by_metric.items():
        tagged_items = tagged_items.union(rows.select("item", lit(metric)))
    count_exprs = (
        count_if(col("counts") == metric).alias(metric) for metric in rows_by_metric
    )
    return tagged_items.groupBy(col("item.item_id").alias("item_id")).agg(*count_exprs)


def compute_benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """For every indexed document, report the words covered by a match of any benchmark window.

    `spans` holds the maximal [`start`, `end`) ranges of matched words, and `n_hit` is their total
    length. `item_ids` holds the sorted, distinct ids of the matching items; null is treated as a
    regular id. An item shorter than the window yields one window, and an item without words yields
    none. A match may contain up to `slop` inserted words, which count towards `n_hit`.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window))
    matches = materialize(
        index.search(windows.drop("item").dropDuplicates(["phrase"]), slop)
    )
    phrase_docs = matches.select("phrase", *DOCUMENT_KEY_COLUMNS).distinct()
    items_per_doc = (
        salted_join(
            phrase_docs,
            windows.drop("terms"),
            ["phrase"],
            "inner",
            DOCUMENT_KEY_COLUMNS,
            matches,
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set("item"))["item_id"].alias("item_ids"))
    )
    report = index.lengths().join(
        _merge_match_spans(matches).join(items_per_doc, list(DOCUMENT_KEY_COLUMNS)),
        [*DOCUMENT_KEY_COLUMNS],
        "left",
    )
    for name in ("spans", "item_ids"):
        empty_array = array().cast(report.schema[name].dataType)
        report = report.withColumn(name, coalesce(name, empty_array))
    report = report.fillna(0, ["n_hit"]).withColumn("contaminated", col("n_hit") > 0)
    return report.select(*DOCUMENT_KEY_COLUMNS, "doc_id", *_RESULT_COLUMNS)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per `item` and distinct window, with its `terms` and their hash (`phrase`)."""
    if window < 1:
        raise ValueError(f"A window must have words, not {window}")
    items = benchmark.select(struct("item_id").alias("item"), "text")
    items = with_column_no_inline(items, "words", extract_terms(col("text"))).filter(
        size("words") > 0
    )
    window_start = explode(
        sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    )
    terms = F.slice("words", col("first"), window)
    phrase_hash = substring(digest(array_join(terms, " ")), 1, _PHRASE_BYTES)
    windows = items.withColumn("first", window_start)
    return windows.select(
        "item", phrase_hash.alias("phrase"), terms.alias("terms")
    ).distinct()


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans.

    Matches are first aggregated by start, so a window partition has at most one row per word.
    """
    start, end = col("start"), col("end")
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(start)
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*DOCUMENT_KEY_COLUMNS, start)
        .agg(F.max(end).alias("end"))
        .withColumn("opens", coalesce(start > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "span")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.sum(end - start).alias("n_hit"),
            sort_array(collect_list(struct(start, end))).alias("spans"),
        )
    )
