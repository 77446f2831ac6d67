"""Tests for mapping-driven migrations, checked against hand-computed results."""

import json
import tomllib
from datetime import date

import pytest

from docferry.jobs.migrations import migrate_by_mapping
from docferry.operators import mapping as mapping_module
from docferry.operators.mapping import MappingError
from docferry.sources.database import Database
from docferry.sources.ledger import read_quarantine
from docferry.sources.sinks import Sink
from docferry.sources.tables import read_documents
from tests.support import (
    collect_as_map,
    day,
    documents,
    count_scanned_rows,
    collect_sorted,
    write_parquet,
)

ORDERS_MAPPING = tomllib.loads("""
    table = "orders"
    uri = "/orders/{}.json"
    newest_by = "placed"
    collections = ["order"]
    rest = true
    drop = ["buyer"]

    [members]
    day = { column = "placed", type = "date" }
    meta.members = { version = { constant = [2] }, since = { constant = 2025-01-01 } }
    who = { lookup = "people", on = { buyer = "id" }, column = "name" }

    [members.lines]
    children = "items"
    on = { ID = "order_id" }
    order_by = "price"
    count_as = "n_lines"
    members.tags = { children = "tags", on = { sku = "sku" }, column = "tag" }
    members.price = { column = "price", type = "decimal(6,2)" }
    """)


@pytest.fixture
def source(tmp_path):
    tables = {
        "orders": (
            [(1, 7, day(1), "old"), (1, 7, day(2), 'q"')]
            + [(2, None, None, None), (None, 7, None, "")],
            "id int, buyer int, placed timestamp_ntz, `_row` string",
        ),
        "people": (
            [(7, "Ann"), (7, "Zoë"), (None, "Nobody")],
            "id bigint, name string",
        ),
        "items": (
            [(1, "a", 10.0), (1, "b", 2.675), (1, "b", 2.675), (1, None, 1e9)]
            + [(5, "a", 1.0), (None, "a", 1.0)],
            "order_id bigint, sku string, price double",
        ),
        "tags": ([("a", "y"), ("a", "x"), ("gone", "z")], "sku string, tag string"),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(tmp_path / "tables" / f"{name}.parquet", rows, schema)
    return str(tmp_path / "tables")


def test_builds_nested_documents_and_quarantines_orphans(
    spark, cluster_like, source, target
):
    assert migrate_by_mapping(spark, target, ORDERS_MAPPING, source) == (2, 4)
    meta = '"meta":{"version":[2],"since":"2025-01-01"}'
    lines = '{"tags":[],"price":null},' + '{"tags":[],"price":2.68},' * 2
    lines += '{"tags":["x","y"],"price":10.00}'
    assert collect_sorted(
        read_documents(spark, target), "uri", "content", "collections", "n_lines"
    ) == [
        (
            "/orders/1.json",
            f'{{"day":"2025-01-02",{meta},"who":"Zoë","lines":[{lines}],"id":1,"_row":"q\\""}}',
            ["order"],
            4,
        ),
        (
            "/orders/2.json",
            f'{{"day":null,{meta},"who":null,"lines":[],"id":2,"_row":null}}',
            ["order"],
            0,
        ),
    ]
    assert collect_sorted(read_quarantine(spark, target), "reason", "record") == [
        ("no_key", '{"id":null,"buyer":7,"placed":null,"_row":""}'),
        ("no_parent", '{"order_id":5,"sku":"a","price":1.0}'),
        ("no_parent", '{"order_id":null,"sku":"a","price":1.0}'),
        ("no_parent", '{"sku":"gone","tag":"z"}'),
    ]


def test_rewrites_collection_in_place(spark, source, target):
    body = '{"by":{"id":"7"},"note":null,"tax":1,"sum":"2.5","exact":0.10000000000000000001}'
    Sink(target).write(documents(spark, {"a": body, "b": {}, "xml": "<a/>"}))
    mapping = {
        "collection": "all",
        "collections": "v2",
        "drop": ["tax", "sum"],
        "members": {
            "remark": "note",
            "total": {"column": "sum", "type": "decimal(6,2)"},
            "who": {"lookup": "people", "on": {"by.id": "id"}, "column": "name"},
            "since": {"constant": date(2025, 1, 1)},
        },
    }
    assert migrate_by_mapping(spark, target, mapping, source, database=target) == (3, 0)
    docs = read_documents(spark, target)
    assert collect_as_map(docs, "uri", "content") == {
        "a": '{"by":{"id":"7"},"remark":null,"exact":0.10000000000000000001,'
        '"total":2.50,"who":"Zoë","since":"2025-01-01"}',
        "b": '{"total":null,"who":null,"since":"2025-01-01"}',
        "xml": "<a/>",
    }
    assert collect_sorted(docs, "collections") == [(["all", "v2"],)] * 3
    migrate_by_mapping(
        spark, target, {"collection": "v2", "drop": "since"}, database=target
    )
    rewritten = collect_as_map(read_documents(spark, target), "uri", "content")
    assert json.loads(rewritten["b"]) == {"total": None, "who": None}


@pytest.mark.parametrize(
    ("member", "message"),
    [
        ("nope", "member m names the unknown column nope"),
        ({"lookup": "nope", "on": {"id": "id"}, "column": "id"}, "unknown table nope"),
        (
            {"lookup": "people", "on": {"id": "nope"}, "column": "name"},
            "unknown column nope",
        ),
        ({"lookup": "people", "column": "name"}, "needs on"),
        (
            {"children": "items", "on": {"id": "order_id"}, "members": {"n": "id"}},
            "m.n names",
        ),
        (
            {"children": "tags", "on": {"id": "sku"}, "rest": True, "order_by": "n"},
            "to order by",
        ),
        ({"column": "id", "type": "money"}, "cannot be cast"),
        ({"colum": "id"}, "cannot have colum"),
        (2, "must be a name or a table"),
    ],
)
def test_invalid_mapping_raises_before_writing(spark, source, target, member, message):
    mapping = {**ORDERS_MAPPING, "members": {**ORDERS_MAPPING["members"], "m": member}}
    with pytest.raises(MappingError, match=message):
        migrate_by_mapping(spark, target, mapping, source)
    assert not Database(spark, target).exists()


BASKETS_MAPPING = {
    "table": "baskets",
    "unique": True,
    "members": {"items": {"children": "items", "on": {"own": "basket"}, "column": "n"}},
}


def write_baskets(table_dir, baskets, items) -> str:
    write_parquet(table_dir / "baskets.parquet", baskets, "id int, own int")
    write_parquet(table_dir / "items.parquet", items, "basket int, n int")
    return str(table_dir)


def test_short_child_lists_need_one_data_scan_and_one_key_scan(spark, tmp_path, target):
    items = [(n % 10, n) for n in range(2_000)]
    table_dir = write_baskets(tmp_path / "tables", [(n, n) for n in range(10)], items)
    n_scanned = count_scanned_rows(
        spark, lambda: migrate_by_mapping(spark, target, BASKETS_MAPPING, table_dir)
    )
    assert n_scanned < 2.5 * len(items)
    body = collect_as_map(read_documents(spark, target), "uri", "content")["3"]
    assert json.loads(body) == {"items": list(range(3, 2_000, 10))}


@pytest.mark.parametrize("longest", [0, 2, 100])
def test_long_and_short_lists_handle_nulls_and_duplicates_consistently(
    spark, cluster_like, tmp_path, target, monkeypatch, longest
):
    monkeypatch.setattr(mapping_module, "MAX_SHORT_LIST", longest)
    baskets = [(1, 7), (2, 7), (3, 8), (4, None), (5, 9)]
    items = [
        (7, 10),
        (7, 9),
        (7, None),
        (7, 9),
        (8, 2),
        (8, 1),
        *[(None, 1), (6, 1)] * 3,
    ]
    table_dir = write_baskets(tmp_path / "tables", baskets, items)
    assert migrate_by_mapping(spark, target, BASKETS_MAPPING, table_dir) == (5, 6)
    expected_items = {
        "1": "null,9,9,10",
        "2": "null,9,9,10",
        "3": "1,2",
        "4": "",
        "5": "",
    }
    expected_bodies = {
        uri: f'{{"items":[{text}]}}' for uri, text in expected_items.items()
    }
    assert (
        collect_as_map(read_documents(spark, target), "uri", "content")
        == expected_bodies
    )


def test_empty_child_table_produces_empty_lists(spark, tmp_path, target):
    table_dir = write_baskets(tmp_path / "tables", [(1, 7)], [])
    assert migrate_by_mapping(spark, target, BASKETS_MAPPING, table_dir) == (1, 0)
    assert collect_sorted(read_documents(spark, target), "content") == [
        ('{"items":[]}',)
    ]
