from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, lit, md5, when

from docferry.operators import estimates
from docferry.queries import estimates as queries
from docferry.sources.tables import DOCUMENT_SCHEMA
from tests.support import create_df, read_rows, collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_tag(rows) -> dict[str, list[dict]]:
    rows_by_tag = defaultdict(list)
    for row in rows:
        for tag in set(row["collections"] or ()) - {None}:
            rows_by_tag[tag].append(row)
    return rows_by_tag


def generate_skewed_log(spark, n_rows):
    """Generate a change log with one URI in a third of the rows, a few repeated, the rest unique."""
    row_id = col("id")
    repeated_uri = when(row_id % 100 == 1, -2 - row_id % 400).when(
        row_id % 1100 == 2, -9
    )
    uri = when(row_id % 3 == 0, -1).otherwise(coalesce(repeated_uri, row_id))
    return spark.range(n_rows, numPartitions=5).select(
        uri.cast("string").alias("uri"),
        md5(row_id.cast("string")).alias("content"),
        lit(["all"]).alias("collections"),
        lit(False).alias("deleted"),
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    writes_by_tag = group_by_tag(
        row for row in read_rows(data_dir, "doc_changes") if not row["deleted"]
    )
    results = queries.approx_distinct_documents(spark, data_dir).collect()
    assert {row[:2] for row in results} == {
        (tag, len(rows)) for tag, rows in writes_by_tag.items()
    }
    for tag, _, n_uris, n_bodies in results:
        for estimate, column in ((n_uris, "uri"), (n_bodies, "content")):
            exact_count = len({row[column] for row in writes_by_tag[tag]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


@pytest.mark.parametrize("n_rows", [1_400, 2_500, 200_000])
def test_approx_distinct_counts_ignore_order_partitioning_and_duplicates(spark, n_rows):
    log_df = generate_skewed_log(spark, n_rows)
    variants = [
        log_df.coalesce(1),
        log_df.union(log_df),
        log_df.repartition(1).sortWithinPartitions("content"),
    ]
    results = {estimates.approx_distinct_documents(df).first()[2:] for df in variants}
    assert len(results) == 1
    assert results.pop()[1] == pytest.approx(n_rows, rel=0.03)


def test_size_quantiles_are_within_rank_error_bound(spark, data_dir):
    docs_by_tag = group_by_tag(read_rows(data_dir, "doc_store"))
    results = queries.approx_document_size_quantiles(spark, data_dir).collect()
    assert sorted(row.collection for row in results) == sorted(docs_by_tag)
    for tag, n_docs, max_bytes, *quantiles in results:
        sizes = sorted(len(row["content"].encode()) for row in docs_by_tag[tag])
        assert (n_docs, max_bytes) == (len(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.005 * n_docs + 1
            assert size in sizes
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank - tolerance <= probability * n_docs <= max_rank + tolerance


def assert_hot_uris(results, uris):
    counts, total = Counter(uris), len(uris)
    assert {uri for uri, n in counts.items() if n >= 0.002 * total} <= {
        row.uri for row in results
    }
    for uri, estimate, n_rows in results:
        assert n_rows == total
        assert (
            counts[uri] >= 0.001 * total
            and abs(estimate - counts[uri]) <= 0.001 * total
        )


def test_detects_hot_uris(spark, data_dir):
    uris = [row["uri"] for row in read_rows(data_dir, "doc_changes")]
    assert_hot_uris(queries.approx_hot_uris(spark, data_dir).collect(), uris)


def test_detects_hot_uris_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = generate_skewed_log(spark, 200_000)
    uris = log_df.select("uri").toArrow()["uri"].to_pylist()
    assert_hot_uris(estimates.approx_hot_uris(log_df).collect(), uris)
    assert estimates.approx_hot_uris(log_df.filter("uri = 'none'")).collect() == []


def assert_even_ranges(results, uris):
    uris, ranges = sorted(uris), sorted(results)
    assert [row.range_no for row in ranges] == list(range(1, min(16, len(uris)) + 1))
    start = 0
    for _, first_uri, last_uri, n_docs in ranges:
        assert (first_uri, last_uri) == (uris[start], uris[start + n_docs - 1])
        assert abs(n_docs - len(uris) / 16) <= 0.01 * len(uris) + 1
        start += n_docs
    assert start == len(uris)


def test_uri_ranges_are_balanced(spark, data_dir):
    uris = [row["uri"] for row in read_rows(data_dir, "doc_store")]
    assert_even_ranges(queries.approx_uri_ranges(spark, data_dir).collect(), uris)


@pytest.mark.parametrize("n_docs", [0, 5, 17, 300_000])
def test_uri_ranges_are_balanced_for_small_and_sampled_tables(spark, n_docs):
    docs_df = spark.range(n_docs).select(col("id").cast("string").alias("uri"))
    assert_even_ranges(
        estimates.approx_uri_ranges(docs_df).collect(), list(map(str, range(n_docs)))
    )


def test_approx_distinct_counts_exclude_null_content(spark):
    log_df = create_df(
        spark, [("", None, ["t"], False)], f"{DOCUMENT_SCHEMA}, deleted boolean"
    )
    assert collect_sorted(estimates.approx_distinct_documents(log_df)) == [
        ("t", 1, 1, 0)
    ]
