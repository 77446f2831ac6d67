"""Tests for syncing a collection with its source tables and for point-in-time restore."""

import pytest

from docferry.jobs import databases, migrations, upkeep
from docferry.operators.mapping import MappingError
from docferry.sources.database import Database
from docferry.sources.mirroring import TooManyDeletesError
from docferry.sources.sinks import Sink
from docferry.sources.tables import CHANGE_LOG_SCHEMA, read_change_log
from tests.support import day, documents, create_df, collect_sorted, write_parquet
from tests.test_upkeep import apply, read_contents

PEOPLE_MAPPING = {
    "table": "people",
    "collections": ["person"],
    "members": {"name": "name"},
}


def test_sync_writes_only_changed_documents(spark, tmp_path, target):
    def sync(dir_name, rows, mapping=PEOPLE_MAPPING, **options) -> tuple:
        write_parquet(
            tmp_path / dir_name / "people.parquet", rows, "id int, name string"
        )
        result = migrations.sync_by_mapping(
            spark, target, mapping, str(tmp_path / dir_name), **options
        )
        return result.n_inserted, result.n_replaced, result.n_deleted, result.n_rejected

    assert sync("first", [(1, "Ann"), (2, "Bo"), (3, "Cy"), (None, "Nobody")]) == (
        3,
        0,
        0,
        1,
    )
    Sink(target, mode="append").write(documents(spark, {"/other": "0"}))
    updated_rows = [(1, "Ann"), (2, None), (4, "Di")]
    assert sync("second", updated_rows, max_deletes=1) == (1, 1, 1, 0)
    assert sync("again", updated_rows) == (0, 0, 0, 0)
    with pytest.raises(TooManyDeletesError, match="3 documents"):
        sync("empty", [], max_deletes=2)
    with pytest.raises(MappingError, match="collections"):
        sync("unowned", [], {**PEOPLE_MAPPING, "collections": [""]})
    people = {"1": '{"name":"Ann"}', "2": '{"name":null}', "4": '{"name":"Di"}'}
    assert read_contents(spark, target) == {**people, "/other": "0"}


def test_history_enabled_on_existing_database_ignores_stale_changes(spark, target):
    Sink(target).write(documents(spark, {"/a": "0", "/b": "0", "/c": "0"}))
    apply(spark, target, "early", ("/a", "3", 3), ("/b", None, 3), ("/c", None, 2))
    Sink(target, mode="upsert").write(documents(spark, {"/c": "revived"}))
    upkeep.keep_history(spark, target, "day")
    apply(spark, target, "late", ("/a", "1", 1), ("/b", "1", 1), ("/a", "5", 5))
    assert read_contents(spark, target, as_of="2025-01-04") == {
        "/a": "3",
        "/c": "revived",
    }
    for timestamp in "2025-01-02", "soon":
        with pytest.raises((LookupError, ValueError), match=timestamp):
            upkeep.rewind(spark, target, timestamp)
    with pytest.raises(ValueError, match="already"):
        upkeep.keep_history(spark, target)
    assert Database(spark, target).version == 5


def test_copied_database_history_does_not_tombstone_reinserted_document(spark, target):
    Sink(target).write(documents(spark, {"/a": "0", "/b": "0"}))
    apply(spark, target, "deletes", ("/a", None, 2), ("/b", None, 2))
    Sink(target, mode="upsert").write(documents(spark, {"/a": "revived"}))
    databases.create_database(spark, target, f"{target}-copy", history="day")
    log_entries = collect_sorted(
        read_change_log(spark, f"{target}-copy"), "uri", "deleted"
    )
    snapshot = read_contents(spark, f"{target}-copy", as_of="2025-01-03")
    assert (snapshot, log_entries) == ({"/a": "revived"}, [("/a", False), ("/b", True)])


def test_restoring_collection_leaves_other_collections_unchanged(spark, target):
    bill_docs = documents(
        spark, dict.fromkeys(["/same", "/edited", "/gone", "/left"], "0"), "bill"
    )
    Sink(target).write(
        bill_docs.union(documents(spark, {"/joined": "0", "/other": "0"}))
    )
    upkeep.keep_history(spark, target)
    changes = [
        ("/edited", "1", "bill", 1),
        ("/same", "0", "bill", 3),
        ("/gone", None, None, 3),
        *((uri, "3", "bill", 3) for uri in ("/edited", "/joined", "/new")),
        *((uri, "3", "all", 3) for uri in ("/left", "/other")),
    ]
    rows = [
        (uri, body, [tag], day(n), n, body is None) for uri, body, tag, n in changes
    ]
    databases.apply_increment(create_df(spark, rows, CHANGE_LOG_SCHEMA), target)
    before_restore = read_contents(spark, target)

    result = upkeep.rewind(spark, target, "2025-01-02", "bill")
    assert (result.n_inserted, result.n_replaced, result.n_deleted) == (1, 3, 1)
    restored = dict.fromkeys(["/same", "/gone", "/left", "/joined"], "0")
    assert read_contents(spark, target) == {**restored, "/edited": "1", "/other": "3"}
    assert read_contents(spark, target, as_of="2025-01-04") == before_restore
