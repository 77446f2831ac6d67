import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from docferry.jobs.merging import merge_into_documents
from docferry.operators.rewriting import transform_documents
from docferry.queries import documents as queries
from docferry.queries import migrations
from docferry.sources.ledger import read_quarantine
from docferry.sources.sinks import Sink
from docferry.sources.tables import read_documents
from tests.support import (
    collect_as_map,
    documents,
    create_df,
    is_strict_json,
    read_rows,
    collect_sorted,
)


def parse_json_exact(text: str):
    return json.loads(text, parse_float=Decimal)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_transform_collection_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {
        row.uri: row for row in queries.transform_collection(spark, data_dir).collect()
    }
    store = read_rows(data_dir, "doc_store")
    source_rows = [
        row for row in store if {"vendor", "invoice"} & set(row["collections"])
    ]
    assert len(actual) == len(source_rows)
    for row in source_rows:
        result = actual[row["uri"]]
        body = (
            parse_json_exact(row["content"]) if is_strict_json(row["content"]) else None
        )
        if not isinstance(body, dict):
            assert result[1:] == (row["content"], False, None)
            continue
        body.pop("taxNo", None)
        if "note" in body:
            body["remark"] = body.pop("note")
        body["schemaVersion"] = 2
        assert (parse_json_exact(result.content), *result[2:]) == (
            body,
            True,
            ",".join(sorted(body)),
        )


def test_preserves_nested_numeric_literals(spark):
    numbers = (
        "[1.50,-0,1E400,0.1234567890123456789012345678901234567890123," + "9" * 60 + "]"
    )
    docs_df = documents(
        spark, {"d": f'{{"a":{{"drop":{numbers},"s":"1 \\"2\\" $3"}},"drop":1}}'}
    )
    content = transform_documents(docs_df, drop=["drop"]).first().content
    assert content == f'{{"a":{{"drop":{numbers},"s":"1 \\"2\\" $3"}}}}'


def test_leaves_malformed_json_unchanged(spark):
    # Synthetic examples of malformed JSON.
    malformed = [
        '{"a":01}',
        '{"a":1.}',
        '{"a":1.5.5}',
        '{"a":--1}',
        "{1:2}",
        '{"a":1 2}',
        '{"a":1e}',
    ]
    transformed_df = transform_documents(
        documents(spark, dict(zip(malformed, malformed))), assign={"v": 1}
    )
    assert collect_as_map(transformed_df, "uri", "content") == dict(
        zip(malformed, malformed)
    )


@pytest.mark.parametrize("depth", [1, 16, 17, 990])
def test_preserves_unmodified_fields_verbatim_at_any_depth(spark, depth):
    nested = "[" * depth + '"],\\"}", "\\ud800é\U0001f69a"' + "]" * depth
    docs_df = documents(
        spark, {"d": f' {{"z" : {nested} ,\n"dr\\u006fp":{nested},"a":{{ }}}} '}
    )
    content = transform_documents(docs_df, drop=["drop"]).first().content
    assert content == f'{{"z" : {nested} ,"a":{{ }}}}'


def test_rename_allows_swaps_and_rejects_duplicate_targets(spark):
    docs_df = documents(spark, {"d": '{"a":1,"b":2}'})
    assert (
        transform_documents(docs_df, rename={"a": "b", "b": "a"}).first().content
        == '{"b":1,"a":2}'
    )
    with pytest.raises(ValueError, match="same name"):
        transform_documents(docs_df, rename={"a": "c", "b": "c"})


def test_applies_transformations_in_order(spark):
    docs_df = documents(
        spark, {"all": {"a": None, "b": 2, "c": 3, "v": 0}, "none": {"b": 2}}
    )
    transformed_df = transform_documents(
        docs_df, rename={"a": "b", "c": "d"}, assign={"v": {"k": [1]}}
    )
    assert {
        uri: json.loads(text)
        for uri, text in collect_as_map(transformed_df, "uri", "content").items()
    } == {
        "all": {"b": None, "d": 3, "v": {"k": [1]}},
        "none": {"b": 2, "v": {"k": [1]}},
    }


def test_merge_updates_in_place_and_quarantines_rejects_idempotently(spark, target):
    bodies = {
        "old": '{"a":1.50, "e\\u0078t" : {"r":0,"R":1e400},"z":null}',
        "bare": "{ }",
        "flat": '{"ext":[1]}',
        "array": "[]",
        "unasked": "{ }",
    }
    Sink(target, keep=["note"]).write(
        documents(spark, bodies).withColumn("note", lit("kept"))
    )
    rows = [(uri, 1) for uri in ("old", "bare", "flat", "array", "absent", None)] + [
        ("bare", 2)
    ]
    results_df = create_df(spark, rows, "doc string, content int")
    for _ in range(2):
        assert merge_into_documents(results_df, target, "ext.r") == (3, 3)
        assert collect_as_map(
            read_documents(spark, target), "uri", "content"
        ) == bodies | {
            "old": '{"a":1.50,"ext":{"r":{"content":1},"R":1e400},"z":null}',
            "bare": '{"ext":{"r":{"content":2}}}',
            "flat": '{"ext":{"r":{"content":1}}}',
        }
    assert (
        collect_sorted(read_documents(spark, target), "collections", "note")
        == [(["all"], "kept")] * 5
    )
    assert collect_sorted(read_quarantine(spark, target), "reason", "record") == [
        ("no_document", '{"doc":"absent","content":1}'),
        ("no_key", '{"doc":null,"content":1}'),
        ("not_object", '{"doc":"array","content":1}'),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_merged_deliveries_match_python_reference(spark, request, tables):
    def count_json_nodes(value) -> int:
        children = list(value.values()) if isinstance(value, dict) else value
        return 1 + (
            sum(map(count_json_nodes, children)) if isinstance(children, list) else 0
        )

    data_dir = request.getfixturevalue(tables)
    ship_dates_by_vendor = defaultdict(list)
    for row in read_rows(data_dir, "deliveries"):
        ship_dates_by_vendor[row["vendor_uri"]].append(
            row["shipped_at"] and row["shipped_at"].date()
        )
    store = {row["uri"]: row["content"] for row in read_rows(data_dir, "doc_store")}
    actual = migrations.merge_results_into_documents(spark, data_dir).collect()
    assert sorted(row.uri for row in actual) == sorted(store)
    for row in actual:
        ship_dates = ship_dates_by_vendor[row.uri]
        text = store[row.uri]
        if not (
            ship_dates
            and is_strict_json(text)
            and isinstance(body := parse_json_exact(text), dict)
        ):
            assert row[1:] == (False, text, None, None, None)
            continue
        latest_date = max(filter(None, ship_dates), default=None)
        summary = {
            "deliveries": {
                "count": len(ship_dates),
                "last": latest_date and str(latest_date),
            }
        }
        body["ext"] = (
            body["ext"] | summary if isinstance(body.get("ext"), dict) else summary
        )
        assert parse_json_exact(row.content) == body and row.merged
        assert row[3:] == (len(ship_dates), latest_date, count_json_nodes(body))
