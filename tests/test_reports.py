"""Test reports on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from docferry.ml.features import assemble_features, filter_numeric_rows
from docferry.operators import collections, extraction, links, loading, versions
from docferry.queries import documents as reports
from docferry.sources.tables import (
    CHANGE_LOG_SCHEMA,
    DOCUMENT_SCHEMA,
    REQUEST_SCHEMA,
    STORE_SCHEMA,
)
from tests.support import (
    collect_as_map,
    day,
    documents,
    create_df,
    get_executed_plan,
    collect_sorted,
    write_parquet,
)


def history(spark):
    """Return a document store and its change log.

    `a` is updated and changes collection, `b` is deleted and recreated, `c` is inserted,
    and `d` is unchanged.
    """
    store = [("a", "a0", ["x"]), ("b", "b0", ["x"]), ("d", "d0", ["y"])]
    change_log = [
        ("a", "a1", ["y"], day(3), 5, False),
        ("a", "a0", ["x"], day(2), 1, False),
        ("a", "a1", ["x"], day(3), 4, False),
        ("b", None, None, day(2), 2, True),
        ("b", "b1", ["x"], day(4), 6, False),
        ("c", "c1", ["x", "y"], day(3), 3, False),
        ("c", "c1", ["x", "y"], day(3), 3, False),
    ]
    return create_df(spark, store, DOCUMENT_SCHEMA), create_df(
        spark, change_log, CHANGE_LOG_SCHEMA
    )


def test_snapshot_diff(spark):
    assert collect_sorted(
        versions.snapshot_diff(*history(spark), "2025-01-01", "2025-01-03")
    ) == [
        ("a", "modified", True, True, "a1"),
        ("b", "removed", None, None, None),
        ("c", "added", None, None, "c1"),
    ]
    assert versions.snapshot_diff(*history(spark), "2025-01-04", "2025-01-09").isEmpty()


def test_fetch_as_of_aggregates_only_requested_documents(spark, cluster_like):
    lookups = [
        ("a", day(1)),
        ("a", day(3)),
        ("b", day(3)),
        ("b", None),
        ("c", day(2)),
        ("c", None),
    ]
    requests = [(n, *request) for n, request in enumerate([*lookups, (None, None)])]
    result_df = versions.fetch_as_of(
        create_df(spark, requests, REQUEST_SCHEMA), *history(spark)
    )
    assert collect_sorted(result_df) == [
        (0, "found", None, "a0"),
        (1, "found", 5, "a1"),
        (2, "deleted", 2, None),
        (3, "found", 6, "b1"),
        (4, "unknown", None, None),
        (5, "found", 3, "c1"),
        (6, "unknown", None, None),
    ]
    aggregate_input_plan = get_executed_plan(result_df).split("partial_first(content")[
        1
    ]
    assert aggregate_input_plan.count("LeftSemi") >= 1
    assert "Exchange" not in aggregate_input_plan.split("LeftSemi")[0]


def test_version_history(spark):
    assert collect_sorted(versions.version_history(history(spark)[1])) == [
        (1, "a", 1, day(2), day(3), "create"),
        (2, "b", 1, day(2), day(4), "delete"),
        (3, "c", 1, day(3), None, "create"),
        (4, "a", 2, day(3), day(3), "update"),
        (5, "a", 3, day(3), None, "rewrite"),
        (6, "b", 2, day(4), None, "create"),
    ]


def test_daily_collection_sizes(spark):
    sizes_df = versions.daily_collection_sizes(
        *history(spark), date(2025, 1, 1), date(2025, 1, 4)
    )
    actual = {
        (row.collection, row.as_of_day.day): row.n_docs for row in sizes_df.collect()
    }
    assert [[actual[tag, n] for n in range(1, 5)] for tag in "xy"] == [
        [2, 1, 1, 2],
        [1, 1, 3, 3],
    ]


def test_shard_balance_and_collection_overlap(spark):
    tags = [["a", "b"], ["a", "a"], ["a", "b", None], []]
    rows = [
        (str(n), "é", t, "h", shard) for n, (t, shard) in enumerate(zip(tags, "1123"))
    ]
    docs_df = create_df(spark, rows, STORE_SCHEMA)
    assert collect_sorted(collections.shard_balance(docs_df, 1).drop("host")) == [
        ("a", "1", 2, 4, 2, 2.0),
        ("a", "2", 1, 2, 1, 1.0),
        ("a", "3", 0, 0, 0, 0.0),
        ("b", "1", 1, 2, 1, 1.5),
        ("b", "2", 1, 2, 1, 1.5),
        ("b", "3", 0, 0, 0, 0.0),
    ]
    assert collect_sorted(collections.collection_overlap(docs_df)) == [
        ("a", "b", 2, 3, 2)
    ]


def test_tag_collections_deduplicates_and_drops_empty_tags(spark):
    docs_df = create_df(
        spark, [("1", "new", ["z", "z", None]), ("2", "", None)], DOCUMENT_SCHEMA
    )
    tagged_df = collections.tag_collections(docs_df, "z", col("content"))
    assert collect_as_map(tagged_df, "uri", "collections") == {
        "1": ["z", "new"],
        "2": ["z"],
    }


def test_finds_dangling_references_and_duplicate_documents(spark):
    bodies = {
        "a": {"to": "b"},
        "b": {"to": "gone"},
        "c": {"to": "gone"},
        "d": {"to": 1},
    }
    docs_df = documents(spark, bodies)
    assert collect_sorted(links.dangling_references(docs_df, ["to"])) == [
        ("b", "to", "gone", 2),
        ("c", "to", "gone", 2),
    ]
    assert collect_sorted(loading.find_duplicate_documents(docs_df)) == [("c", "b", 2)]


def test_reconcile_and_key_collision_audit(spark):
    rows = [(1, "a"), (1, "b"), (2, "new"), (3, None), (3, None), (None, "x")]
    view_df = create_df(spark, rows, "id int, name string")
    docs_df = documents(
        spark, {"1": {"name": "b"}, "2": {"name": "old"}, "9": {"name": "z"}}
    )
    assert collect_sorted(loading.reconcile(view_df, docs_df, ["name"])) == [
        ("1", 2, "match"),
        ("2", 1, "stale"),
        ("3", 2, "missing"),
        ("9", 0, "extra"),
    ]
    assert collect_sorted(loading.key_collision_audit(view_df)) == [
        ("", 1, 1, "null_key", 1),
        ("1", 2, 2, "conflicting", 1),
        ("3", 2, 1, "repeated", 1),
    ]


def test_load_report(spark):
    rows = [
        ("a", "1", "s"),
        ("a", "2", "s"),
        ("", "{", "s"),
        ("b", "{", "s"),
        ("b", None, "t"),
    ]
    pairs_df = create_df(spark, rows, "uri string, content string, source string")
    report_df, rejects_df = loading.load_report(pairs_df, by="source")
    assert collect_sorted(report_df) == [("s", 4, 1, 1, 2, 1), ("t", 1, 0, 1, 0, 0)]
    assert collect_sorted(rejects_df, "content", "reason") == [
        ("{", "bad_body"),
        ("{", "no_key"),
        (None, "bad_body"),
    ]


def test_top_documents_breaks_ties_by_uri(spark):
    docs_df = documents(
        spark, {"c": {"v": 2}, "b": {"v": "2"}, "a": {"v": 1}, "n": {"v": "n/a"}}
    )
    top_df = extraction.top_documents(docs_df, "v", "int", n=2)
    assert collect_sorted(top_df, "rank_no", "uri", "v") == [(1, "b", 2), (2, "c", 2)]


def test_enriches_rows_and_explodes_arrays(spark):
    bodies = {
        "many": '{"n":1,"lines":[{"price":1234567890123456.785e0},null]}',
        "one": '{"lines":{"price":"2"}}',
        "none": "<xml/>",
    }
    docs_df = documents(spark, bodies)
    df = create_df(
        spark, [(1, "many"), (2, "none"), (3, "gone"), (4, None)], "id int, link string"
    )
    enriched_df = extraction.enrich_rows(df, docs_df, "link", {"n": "int"}, ["id"])
    assert collect_sorted(enriched_df, "id", "has_document", "n") == [
        (1, True, 1),
        (2, True, None),
        (3, False, None),
        (4, False, None),
    ]
    lines_df = extraction.document_array_to_rows(
        docs_df, "lines", {"price": "decimal(18,2)"}, "line_no"
    )
    assert collect_sorted(lines_df) == [
        ("many", 1, Decimal("1234567890123456.79")),
        ("many", 2, None),
        ("one", 1, Decimal("2.00")),
    ]


def test_features_allow_only_space_padding(spark):
    cases = [(1, " 24 ", 3), (2, "\t24\n", 3), (3, "1", None)]
    df = create_df(spark, cases, "id int, a string, b int")
    vectors = assemble_features(
        filter_numeric_rows(df, ["a", "b"]), ["b", "a"]
    ).collect()
    assert [(row.id, list(row.features)) for row in vectors] == [(1, [3.0, 24.0])]


def write_invoices(data_dir):
    bodies = {
        "/1": '{"buyerId":1,"total":1.005,"vendor":"/v","issued":"2025-01-31"}',
        "/2": '{"buyerId":"1","total":"-3","vendor":"/v","issued":"2025-01-01"}',
        "/3": '{"buyerId":9,"total":"n/a","vendor":"/gone","issued":"2025-02-01"}',
        "/4": '{"buyerId":2,"total":5,"vendor":"/v","issued":"2025-02-30"}',
        "/5": "<xml/>",
    }
    rows = [(uri, body, ["invoice"], "h", "s") for uri, body in bodies.items()]
    rows.append(("/v", '{"name":"Vee"}', ["vendor"], "h", "s"))
    write_parquet(data_dir / "doc_store.parquet", rows, STORE_SCHEMA)
    return str(data_dir)


def test_invoices_are_counted_once_under_buyers_latest_department(spark, tmp_path):
    employees = [(1, day(1), 20), (1, day(2), 10), (1, day(2), 10), (2, None, 99)]
    schema = "employee_id bigint, modified_at timestamp_ntz, department_id bigint"
    write_parquet(tmp_path / "employees.parquet", employees, schema)
    departments = [(10, "ten"), (20, "twenty")]
    write_parquet(
        tmp_path / "departments.parquet", departments, "department_id long, name string"
    )
    assert collect_sorted(
        reports.join_documents_with_rows(spark, write_invoices(tmp_path))
    ) == [
        (10, "ten", 2, Decimal("-1.99")),
        (20, "twenty", 0, Decimal("0.00")),
        (None, None, 3, Decimal("5.00")),
    ]


def test_invoices_are_aggregated_by_vendor_and_month(spark, tmp_path):
    assert collect_sorted(
        reports.save_collection_summaries(spark, write_invoices(tmp_path))
    ) == [
        ("/summaries/2025-01/v", "/v", "2025-01", 2, Decimal("-1.99"), "Vee"),
        ("/summaries/2025-02/gone", "/gone", "2025-02", 1, Decimal("0.00"), None),
    ]
