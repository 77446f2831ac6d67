"""Tests that each layout enables data skipping and that later writes preserve it."""

import json
import math
import zlib
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, spark_partition_id

from docferry.jobs import credit, databases, migrations
from docferry.operators import placement
from docferry.operators.collections import Selection, collection_filter
from docferry.operators.placement import place_documents
from docferry.queries import databases as queries
from docferry.sources import database as database_module
from docferry.sources import layout as layout_module
from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.layout import Layout
from docferry.sources.ledger import read_quarantine
from docferry.sources.signatures import TagCensus
from docferry.sources.sinks import Sink, save_json
from docferry.sources.tables import (
    CHANGE_LOG_SCHEMA,
    IMPORT_SCHEMA,
    collection_scan,
    fetch_documents,
    read_documents,
)
from tests.support import (
    collect_as_map,
    day,
    documents,
    create_df,
    is_strict_json,
    get_executed_plan,
    read_rows,
    count_scanned_rows,
    settings,
    collect_sorted,
    write_parquet,
)

N_DOCS = 20_000
SHARDS = [("h0", "s0"), ("h1", "s0"), ("h1", "s1"), ("h1", "s2"), ("", "")]


def generate_documents(spark, start=0, stop=N_DOCS):
    """Generate documents with 1% tagged `rare` and about 1,000 combinations of the other tags."""
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "concat('/', id) AS uri",
        """concat('{"n":', id, '}') AS content""",
        "array('all', concat('a', id % 31), concat('b', id % 37), if(id % 100 = 7, 'rare', NULL))"
        " AS collections",
    )


def create_changes_df(spark, *rows):
    return create_df(spark, rows, CHANGE_LOG_SCHEMA)


def test_small_collection_scan_skips_most_rows_after_each_write(spark, target):
    def assert_selective_scan(n_rare):
        rows = []
        n_scanned = count_scanned_rows(
            spark, lambda: rows.extend(collection_scan(spark, target, "rare").collect())
        )
        assert len(rows) == n_rare <= n_scanned < N_DOCS / 10
        assert len(read_documents(spark, target).inputFiles()) < 12

    Sink(target, by_collection=True).write(generate_documents(spark))
    assert_selective_scan(200)
    Sink(target, mode="upsert").write(
        generate_documents(spark, N_DOCS // 2, N_DOCS + 10_000)
    )
    assert_selective_scan(300)
    updates = ("/7", "1", ["all"], day(1), 1, False), (
        "/8",
        None,
        ["rare"],
        day(1),
        2,
        False,
    )
    databases.apply_increment(
        create_changes_df(spark, *updates, ("/107", None, None, day(1), 3, True)),
        target,
    )
    assert_selective_scan(299)
    assert read_documents(spark, target).count() == N_DOCS + 9_999


def test_high_cardinality_tags_preserve_file_count_and_data_skipping(spark, target):
    tags = expr("array(uri, 'all', collections[3])")
    Sink(target, by_collection=True).write(
        generate_documents(spark).withColumn("collections", tags)
    )
    assert len(read_documents(spark, target).inputFiles()) == 2
    assert (
        200
        <= count_scanned_rows(spark, collection_scan(spark, target, "rare").collect)
        < 500
    )
    for unique_tag in ("/0", "/19999"):
        assert collect_sorted(collection_scan(spark, target, unique_tag), "uri") == [
            (unique_tag,)
        ]


def test_large_write_with_one_collection_per_partition_avoids_sort_and_shuffle(spark):
    large_df, small_df = (
        generate_documents(spark, 0, n_docs).withColumn("collections", array(lit(tag)))
        for tag, n_docs in (("large", 1_200_000), ("small", 10))
    )
    plan = get_executed_plan(
        Layout().arrange(large_df.union(small_df), [], by_collection=True).rows
    )
    assert "Sort" not in plan and "Exchange" not in plan


def test_sorting_mixed_collections_avoids_partition_skew(spark):
    docs = generate_documents(spark, 0, 600_000).coalesce(1)
    clustered_df = Layout().arrange(docs, [], by_collection=True).rows
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        partition_stats = clustered_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.max("content")
        )
        sizes = [n_docs for _, n_docs, _ in partition_stats.collect()]
    assert "Sort" in get_executed_plan(clustered_df)
    assert sum(sizes) == 600_000 and max(sizes) < 200_000


@pytest.mark.parametrize("is_mixed", [False, True])
def test_large_write_keeps_all_rows_and_enables_data_skipping(
    spark, target, monkeypatch, is_mixed
):
    monkeypatch.setattr(layout_module, "MAX_SORTED_DOCS", 1_000)
    docs = generate_documents(spark)
    if not is_mixed:
        rare_df = generate_documents(spark, N_DOCS, N_DOCS + 200)
        docs = docs.withColumn("collections", array(lit("all")))
        docs = docs.union(rare_df.withColumn("collections", array(lit("rare"))))
    Sink(target, by_collection=True).write(docs)
    assert collect_sorted(
        read_documents(spark, target), *docs.columns
    ) == collect_sorted(docs)
    rare_df = collection_scan(spark, target, "rare")
    assert (
        rare_df.count()
        == 200
        <= count_scanned_rows(spark, rare_df.collect)
        < N_DOCS / 10
    )


def test_planning_large_write_scans_input_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout_module, "MAX_SORTED_DOCS", 100)
    spark.range(1_000).write.parquet(path := str(tmp_path / "rows"))
    docs = spark.read.parquet(path).selectExpr(
        "string(id) AS uri", "array('all') AS collections"
    )
    assert (
        count_scanned_rows(
            spark, lambda: Layout().arrange(docs, [], by_collection=True)
        )
        == 1_000
    )


def test_tag_statistics_handle_nulls_duplicates_and_empty_input(spark, tmp_path):
    def create_partition(name, *tag_lists):
        path = write_parquet(
            tmp_path / f"{name}.parquet", zip(tag_lists), "collections array<string>"
        )
        return spark.read.parquet(path)

    hash_a, hash_b = (zlib.crc32(tag.encode()) for tag in "ab")
    uniform_df = create_partition("three", ["b"], ["b"], ["b"]).union(
        create_partition("one", ["a", "a", None])
    )
    mixed_df = uniform_df.union(create_partition("mixed", None, [], ["a"], [None]))
    assert TagCensus.of(uniform_df) == ([hash_b], 4, 3, False)
    assert TagCensus.of(mixed_df) == ([hash_b, hash_a], 8, 4, True)
    assert TagCensus.of(uniform_df.limit(0)) == ([], 0, 0, False)


def test_large_write_quarantines_invalid_records(spark, target, monkeypatch):
    monkeypatch.setattr(layout_module, "MAX_SORTED_DOCS", 100)
    input_df = spark.range(1_000, numPartitions=2).selectExpr(
        "if(id % 100 = 0, '{', string(id)) AS n"
    )
    assert save_json(
        input_df, "n", target, "all", quarantine=True, by_collection=True
    ) == (990, 10)
    stored = collect_as_map(collection_scan(spark, target, "all"), "uri", "content")
    assert sorted(map(int, stored.values())) == [n for n in range(1_000) if n % 100]


def test_multi_collection_filter_skips_pages_in_current_and_as_of_reads(spark, target):
    docs = generate_documents(spark)
    Sink(target, layout=Layout(by_collection=True, history="month")).write(docs)
    for selection, as_of, max_scanned in [
        (Selection(["all", "rare"]), None, 500),
        (Selection("all", ["rare", "b3", "absent"], "a5"), None, N_DOCS / 10),
        # A tag that is never a document's rarest tag is split into one row range per rarer tag.
        (Selection("all", ["rare", "a3", "absent"], "b5"), None, N_DOCS / 2),
        (Selection("rare", ["a3", "b36"]), "2025-01-01", 500),
        (Selection(any_of=[f"b{n}" for n in range(30, 1_000)]), None, N_DOCS),
        (Selection(none_of=["rare", "b36"]), None, N_DOCS),
    ]:
        result_df = collection_scan(spark, target, selection, as_of).select("uri")
        expected = collect_sorted(collection_filter(docs, *selection), "uri")
        assert (
            0
            < len(expected)
            <= count_scanned_rows(spark, result_df.collect)
            <= max_scanned
        )
        assert collect_sorted(result_df) == expected


def test_tags_with_colliding_hashes_are_distinguished(spark, target):
    tag, colliding_tag = "plumless", "buckeroo"
    assert zlib.crc32(tag.encode()) == zlib.crc32(colliding_tag.encode())
    docs = documents(spark, {"/1": 1}, tag).union(
        documents(spark, {"/2": 2}, colliding_tag)
    )
    Sink(target, by_collection=True).write(docs)
    assert collect_sorted(
        databases.read_collection(spark, target, any_of=[tag]), "uri"
    ) == [("/1",)]
    assert collect_sorted(
        databases.read_collection(spark, target, none_of=[tag]), "uri"
    ) == [("/2",)]


def test_point_lookups_and_updates_avoid_full_scan_and_rewrite(spark, target):
    Sink(target, layout=Layout(by_collection=True, key_buckets=24)).write(
        generate_documents(spark)
    )
    initial_size = Database(spark, target).root.size()
    upsert = ("/1", "1", [], day(2), 1, False)
    delete = ("/2", None, None, day(2), 2, True)
    increment = create_changes_df(spark, upsert, delete)
    late_changes = create_changes_df(spark, ("/2", "revived", [], day(1), 3, False))
    lookup_keys = ["/1", "/2", "/3", "/3", "/é", None]
    contents = {}
    for action in (
        lambda: databases.apply_increment(increment, target),
        lambda: databases.apply_increment(late_changes, target),
        lambda: Sink(target, mode="upsert").write(documents(spark, {"/3": 3, "/é": 4})),
        lambda: contents.update(
            collect_as_map(
                fetch_documents(spark, target, lookup_keys), "uri", "content"
            )
        ),
    ):
        assert 0 < count_scanned_rows(spark, action) < N_DOCS / 5
    assert contents == {"/1": "1", "/3": "3", "/é": "4"}
    assert Database(spark, target).root.size() < 1.2 * initial_size
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "PartitionFilters: [uri_bucket" in get_executed_plan(
            fetch_documents(spark, target, lookup_keys)
        )
    assert (
        count_scanned_rows(spark, collection_scan(spark, target, "rare").collect)
        < N_DOCS / 5
    )
    assert (
        fetch_documents(spark, target, generate_documents(spark, 0, 3_000)).count()
        == 2_999
    )
    assert read_documents(spark, target).count() == N_DOCS


@pytest.mark.parametrize("n_keys", [40, 1_000])
def test_lookup_scans_one_page_per_key_when_keys_outnumber_buckets(
    spark, target, n_keys
):
    docs = generate_documents(spark, 0, 400 * n_keys)
    Sink(target, layout=Layout(key_buckets=4)).write(docs)
    keys_df = generate_documents(spark, 0, n_keys)
    rows = []
    fetched_df = fetch_documents(spark, target, keys_df)
    assert (
        count_scanned_rows(spark, lambda: rows.extend(fetched_df.collect()))
        <= 130 * n_keys
    )
    assert sorted(row[:3] for row in rows) == sorted(keys_df.collect())


def test_shard_assignment_is_balanced_and_only_moves_documents_to_new_host(spark):
    def get_assignments(shards):
        assigned_df = place_documents(generate_documents(spark), shards)
        return {
            uri: tuple(location)
            for uri, *location in collect_sorted(assigned_df, "uri", "host", "shard")
        }

    before = get_assignments(SHARDS)
    after = get_assignments([*SHARDS, ("h2", "s0")])
    for assignments, n_shards in ((before, 5), (after, 6)):
        expected_count, counts = N_DOCS / n_shards, Counter(assignments.values())
        assert len(counts) == n_shards
        assert all(
            abs(count - expected_count) <= 5 * math.sqrt(expected_count) + 1
            for count in counts.values()
        )
    assert {after[uri] for uri in before if before[uri] != after[uri]} == {("h2", "s0")}


def test_placement_preserves_existing_host_and_shard(spark, monkeypatch):
    rows = [("a", "other", "own"), ("b", "h0", None), ("c", "unknown", None)]
    docs = create_df(spark, rows, "uri string, host string, shard string")
    assert collect_sorted(place_documents(docs, SHARDS)) == [
        rows[0],
        ("b", "h0", "s0"),
        rows[2],
    ]
    monkeypatch.setattr(placement, "MAX_SHARDS", 0)
    with pytest.raises(ValueError, match="more than 0 shards"):
        placement.get_distinct_shards(docs)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_placement_after_applying_imports_and_change_log(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stored = {
        row["uri"]: (row["host"], row["shard"])
        for row in read_rows(data_dir, "doc_store")
    }
    source_by_uri = dict.fromkeys(stored, "store")
    for row in read_rows(data_dir, "doc_imports"):
        if row["uri"] and is_strict_json(row["content"]):
            source_by_uri[row["uri"]] = "import"
    for row in sorted(
        read_rows(data_dir, "doc_changes"), key=lambda row: (row["ts"], row["seq"])
    ):
        source_by_uri[row["uri"]] = None if row["deleted"] else "change"

    rows = queries.place_documents_on_shards(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (uri, source, uri not in stored)
        for uri, source in source_by_uri.items()
        if source
    )
    assert all(row[3:] == stored[row.uri] for row in rows if not row.is_new)
    new_counts = Counter(row[3:] for row in rows if row.is_new)
    shards = set(stored.values())
    expected_count = new_counts.total() / len(shards)
    assert set(new_counts) <= shards
    assert all(
        abs(new_counts[shard] - expected_count) <= 5 * math.sqrt(expected_count) + 1
        for shard in shards
    )


def test_jobs_preserve_layout_columns_placement_and_quarantine(
    spark, awkward_dir, tmp_path, target
):
    docs = place_documents(generate_documents(spark), SHARDS[:2]).withColumn(
        "note", col("uri")
    )
    Sink(
        target, layout=Layout(by_collection=True, members={"v": "int"}), keep=["note"]
    ).write(docs)
    migrations.transform_collection(spark, target, target, "all", assign=["v=2"])
    import_rows = [("/new", '{"v":3}', "rare", "x", None), ("", "1", None, "x", None)]
    imports_path = write_parquet(
        tmp_path / "imports.parquet", import_rows, IMPORT_SCHEMA
    )
    migrations.migrate_documents(spark, imports_path, target)
    source_paths = [
        f"{awkward_dir}/credit_{name}.parquet" for name in ("ratings", "applications")
    ]
    runs = []
    for _ in range(2):
        counts = credit.score_applications(spark, *source_paths, target)
        assert read_quarantine(spark, target).count() == counts.rejected + 1
        runs.append(
            collect_sorted(
                read_documents(spark, target), "uri", "host", "shard", "note", "v"
            )
        )

    assert runs[0] == runs[1] and {row[1:3] for row in runs[0]} == set(SHARDS[:2])
    assert set(
        collect_sorted(docs.select("uri", "host", "shard", "note", lit(2)))
    ) < set(runs[0])
    rare_df = collection_scan(spark, target, "rare")
    assert count_scanned_rows(spark, rare_df.collect) < N_DOCS / 10
    assert Counter(
        json.loads(row.content)["v"] == row.v for row in rare_df.collect()
    ) == {True: 201}


def test_compaction_of_small_appends_preserves_layout(spark, target, monkeypatch):
    monkeypatch.setattr(database_module, "MAX_SEGMENTS", 2)
    for n in range(5):
        sink = Sink(target, "append", layout=Layout(by_collection=True, key_buckets=2))
        sink.write(documents(spark, {str(n): n}))
    segments = Database(spark, target).segments(DOCUMENTS)
    assert len(segments) == 3 and all(
        s.bit_owners is not None and s.partition_by for s in segments
    )
    assert fetch_documents(spark, target, "01234").count() == 0
    assert fetch_documents(spark, target, list("01234")).count() == 5
