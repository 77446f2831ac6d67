import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from docferry.operators.collections import collection_count
from docferry.queries import loads
from docferry.sources.database import Database
from docferry.sources.sinks import (
    RejectedRowsError,
    read_rejects,
    save_json,
    save_keyed_documents,
    save_rows,
)
from docferry.sources.tables import collection_scan, read_documents
from tests.support import (
    collect_as_map,
    create_df,
    is_strict_json,
    get_executed_plan,
    read_rows,
    settings,
    collect_sorted,
)

PEOPLE_SCHEMA = "id int, name string, seen int"
UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def read_stored_documents(spark, path):
    return collect_sorted(read_documents(spark, path), "uri", "content", "collections")


def test_save_rows_keys_by_first_column_and_assigns_collections(spark, target):
    df = create_df(spark, [(1, "a", 0), (2, "", 0)], PEOPLE_SCHEMA)
    assert save_rows(df, target, ["people", col("name")]) == (2, 0)
    assert read_stored_documents(spark, target) == [
        ("1", '{"id":"1","name":"a","seen":"0"}', ["people", "a"]),
        ("2", '{"id":"2","name":"","seen":"0"}', ["people"]),
    ]
    counts = [
        collection_count(read_documents(spark, target), tag).first()[0]
        for tag in ("a", "A")
    ]
    assert counts == [1, 0]


def test_save_rows_deduplicates_by_key(spark, target):
    df = create_df(
        spark, [(1, "z", None), (1, "a", 2), (1, "b", 2), (1, "c", 1)], PEOPLE_SCHEMA
    )
    save_rows(df, target, order_by="seen")
    assert read_stored_documents(spark, target) == [
        ("1", '{"id":"1","name":"b","seen":"2"}', [])
    ]


def test_input_columns_can_share_names_with_document_columns(spark, target):
    schema = "uri string, content string, collections int"
    df = create_df(spark, [("k", "1", 1), ("k", "2", 0)], schema)
    save_rows(df, target, order_by="collections")
    assert read_stored_documents(spark, target) == [
        ("k", '{"uri":"k","content":"1","collections":"1"}', [])
    ]


def test_null_key_fails_load_unless_quarantined(spark, target):
    df = create_df(spark, [(1, "a", 0), (None, "lost", None)], PEOPLE_SCHEMA)
    with pytest.raises(RejectedRowsError, match="no_key.*lost"):
        save_rows(df, target)
    assert Database(spark, target).version == 0
    assert save_rows(df, target, quarantine=True) == (1, 1)
    assert collect_sorted(read_rejects(spark, target, PEOPLE_SCHEMA)) == [
        (None, "lost", None, "no_key")
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"mode": "append"}, [("1", "old"), ("2", "new"), ("2", "old"), ("3", "new")]),
        ({"mode": "upsert"}, [("1", "old"), ("2", "new"), ("3", "new")]),
        ({"mode": "overwrite"}, [("2", "new"), ("3", "new")]),
        ({"mode": "append", "replacing": "old"}, [("2", "new"), ("3", "new")]),
        (
            {"mode": "upsert", "replacing": "other"},
            [("1", "old"), ("2", "new"), ("3", "new")],
        ),
    ],
)
def test_save_modes_keep_or_replace_existing_documents(
    spark, target, options, expected
):
    save_rows(spark.range(1, 3), target, "old", unique=True)
    save_rows(spark.range(2, 4), target, "new", unique=True, **options)
    assert [
        (uri, tags[0]) for uri, _, tags in read_stored_documents(spark, target)
    ] == expected


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_upsert_rewrites_only_affected_segments(spark, target, broadcast_bytes):
    def get_input_files() -> set[str]:
        return set(read_documents(spark, target).inputFiles())

    save_json(create_df(spark, [("1",)], "text string"), "text", target, "feed")
    feed_files = get_input_files()
    people_df = create_df(spark, [(1, "a", 5), (2, "b", 6)], PEOPLE_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        save_rows(
            people_df, target, "old", mode="upsert", format="orc", partition_by=["seen"]
        )
        save_rows(people_df.filter("id = 2"), target, "new", mode="upsert")
        save_rows(spark.range(9, 10), target, "newer", mode="upsert", replacing="new")
    assert feed_files <= get_input_files()
    assert sorted(tags[0] for _, _, tags in read_stored_documents(spark, target)) == [
        "feed",
        "newer",
        "old",
    ]


def test_save_raises_on_existing_database_by_default_and_on_unknown_mode(spark, target):
    save_rows(spark.range(1), target, unique=True)
    with pytest.raises(FileExistsError):
        save_rows(spark.range(1), target)
    with pytest.raises(ValueError, match="mode"):
        save_rows(spark.range(1), target, mode="merge")


def test_supports_mixed_file_formats_and_partition_pruning(spark, target):
    df = create_df(spark, [(1, '"a"', 5), (2, '"b"', 6), (3, "{", 6)], PEOPLE_SCHEMA)
    save_rows(df, target, "rows", format="orc", partition_by=["seen"])
    save_json(
        df,
        "name",
        target,
        "json",
        mode="append",
        quarantine=True,
        partition_by=["seen"],
    )
    filtered_df = read_documents(spark, target).filter("seen = 6")
    assert sorted(
        tags[0] for (tags,) in collect_sorted(filtered_df, "collections")
    ) == ["json", "rows", "rows"]
    assert "PartitionFilters: [isnotnull(seen" in get_executed_plan(filtered_df)
    assert collect_sorted(read_rejects(spark, target, PEOPLE_SCHEMA)) == [
        (3, "{", 6, "bad_body")
    ]


def test_save_json_stores_each_string_verbatim_with_uuid_key(spark, target):
    df = create_df(
        spark, [('{ "a" : 1.50 }',), ("[]",), ("[]",)], "text string"
    ).coalesce(1)
    assert save_json(df, "text", target, "feed") == (3, 0)
    contents = collect_as_map(collection_scan(spark, target, "feed"), "uri", "content")
    assert sorted(contents.values()) == ["[]", "[]", '{ "a" : 1.50 }']
    assert all(UUID_PATTERN.fullmatch(uri) for uri in contents)


def test_load_with_all_rows_rejected_creates_empty_table(spark, target):
    df = create_df(spark, [("{",), (None,)], "text string")
    assert save_json(df, "text", target, quarantine=True) == (0, 2)
    assert read_stored_documents(spark, target) == []


def test_save_keyed_documents_preserves_keys_and_bodies(spark, target):
    df = create_df(
        spark, [("a", " 1"), ("a", "{"), ("", "1"), ("b", None)], "k string, v string"
    )
    assert save_keyed_documents(df, "k", "v", target, "t", quarantine=True) == (1, 3)
    assert read_stored_documents(spark, target) == [("a", " 1", ["t"])]
    assert collect_sorted(read_rejects(spark, target, "k string"), "k", "reason") == [
        ("", "no_key"),
        ("a", "bad_body"),
        ("b", "bad_body"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_json_feed_is_saved_without_data_loss_or_duplicates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payloads = [row["payload"] for row in read_rows(data_dir, "json_feed")]
    saved_rows = loads.save_json(spark, data_dir).collect()
    assert Counter(row.content for row in saved_rows) == Counter(
        filter(is_strict_json, payloads)
    )
    assert len({row.uri for row in saved_rows}) == len(saved_rows)
    assert {row.collection for row in saved_rows} == {"feed"}

    keyed_rows = loads.generate_uris(spark, data_dir).collect()
    assert Counter(row.payload for row in keyed_rows) == Counter(payloads)
    assert len({row.uri for row in keyed_rows}) == len(keyed_rows)
