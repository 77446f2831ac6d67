"""Tests for history-enabled databases and the load audit ledger."""

import random
from datetime import UTC, datetime

import pytest

from docferry.jobs import analytics, databases, migrations, sequences
from docferry.sources import load as load_module
from docferry.sources.database import BASE, HISTORY, Database
from docferry.sources.ledger import read_ledger, read_quarantine
from docferry.sources.sinks import Sink
from docferry.sources.tables import (
    CHANGE_LOG_SCHEMA,
    IMPORT_SCHEMA,
    STORE_SCHEMA,
    read_change_log,
    read_documents,
    read_store_and_log,
)
from tests.support import (
    collect_as_map,
    day,
    documents,
    create_df,
    get_executed_plan,
    count_scanned_rows,
    collect_sorted,
    write_parquet,
)

STORE_ROWS = [(uri, "0", ["all"], f"h{n}", "s") for n, uri in enumerate("abcde")]
LOG_ROWS = [
    ("a", "1", ["all"], day(2), 9, False),
    ("a", "2", ["all"], day(3), 1, False),
    ("a", None, None, day(9), 2, True),
    ("b", None, None, day(3), 3, True),
    ("b", "stale", ["all"], day(2), 4, False),
    ("c", None, None, day(1), 5, True),
    ("c", "tie lost", ["all"], day(5), 6, False),
    ("c", None, None, day(5), 7, False),
    ("d", "later", ["all"], day(6), 8, False),
    ("new", "3", ["all"], day(4), 10, False),
]
EXPECTED_AS_OF_DAY_5 = [
    ("a", "2", 1, "deleted"),
    ("c", None, 7, "untouched"),
    ("d", "0", None, "rewritten"),
    ("e", "0", None, "untouched"),
    ("new", "3", 10, "untouched"),
]
LATEST_CONTENTS = {"c": None, "d": "later", "e": "0", "new": "3"}


@pytest.fixture
def store(tmp_path):
    return write_parquet(tmp_path / "store.parquet", STORE_ROWS, STORE_SCHEMA)


def read_contents(spark, database, as_of=None):
    return collect_as_map(
        read_documents(spark, database, as_of=as_of), "uri", "content"
    )


def load(spark, database, rows):
    return databases.apply_increment(
        create_df(spark, rows, CHANGE_LOG_SCHEMA), database
    )


@pytest.mark.parametrize(("seed", "horizon"), [(1, "2025-01-03"), (2, "2025-01-05")])
def test_restore_is_independent_of_batching_and_compaction_horizon(
    spark, store, tmp_path, target, seed, horizon
):
    live_path = str(tmp_path / "live")
    shuffled_rows = random.Random(seed).sample(LOG_ROWS, len(LOG_ROWS))
    databases.create_database(
        spark, store, live_path, key_buckets=seed - 1, history="day"
    )
    load(spark, live_path, shuffled_rows[:6])
    databases.compact_history(spark, live_path, horizon)
    load(spark, live_path, shuffled_rows[4:] * 2)

    restored_df = databases.restore_instant(spark, live_path, "2025-01-05", target)
    assert (
        collect_sorted(restored_df, "uri", "content", "seq", "afterwards")
        == EXPECTED_AS_OF_DAY_5
    )
    assert read_contents(spark, live_path) == LATEST_CONTENTS
    host_by_uri = collect_as_map(read_documents(spark, live_path), "uri", "host")
    assert (
        collect_as_map(restored_df, "uri", "host") == {"a": "h0", **host_by_uri}
        and host_by_uri["c"] == "h2"
    )
    with pytest.raises(LookupError, match="no history"):
        databases.restore_instant(
            spark, live_path, "2025-01-02", str(tmp_path / "refused")
        )
    assert not (tmp_path / "refused").exists()

    load(spark, target, [row for row in LOG_ROWS if row[3] != day(3)])
    assert read_contents(spark, target) == LATEST_CONTENTS
    assert read_contents(spark, target, "2025-01-05") == {
        row[0]: row[1] for row in EXPECTED_AS_OF_DAY_5
    }


def test_compaction_drops_superseded_rows_and_preserves_as_of_reads(
    spark, store, target
):
    databases.create_database(spark, store, target, history="day")
    assert load(spark, target, LOG_ROWS)[4:] == (1, 2, 2, 0, 4)
    for horizon in ("2025-01-05", "2025-01-01"):
        databases.compact_history(spark, target, horizon)
    database = Database(spark, target)
    assert sorted(row.seq for row in database.read(HISTORY).collect()) == [
        1,
        2,
        3,
        7,
        8,
        10,
    ]
    assert collect_sorted(database.read(BASE), "uri") == [("d",), ("e",)]

    assert (
        analytics.count_collection(spark, target, "all", "2025-01-05").first().n_docs
        == 4
    )
    assert collect_sorted(analytics.list_collections(spark, target, "2025-01-09")) == [
        ("all", 3, 7)
    ]
    fetched_df = databases.fetch(spark, target, ["a", "b"], as_of="2025-01-05")
    assert collect_sorted(fetched_df, "uri", "content") == [("a", "2")]
    _, log_df = read_store_and_log(spark, target, "2025-01-05")
    assert "PartitionFilters: [isnotnull(period" in get_executed_plan(log_df)
    with pytest.raises(LookupError, match="no history"):
        read_contents(spark, target, "2025-01-04")
    with pytest.raises(ValueError, match="keeps a history"):
        migrations.apply_changes(spark, target, target)


def test_load_without_timestamps_is_recorded_at_load_time(spark, store, target):
    databases.create_database(spark, store, target, history="month")
    load(spark, target, [("a", "1", ["other"], day(2), 1, False)])
    Sink(target, "upsert", replacing="all").write(documents(spark, {"b": 5}))
    load(spark, target, [(uri, "late", [], day(3), 2, False) for uri in "bc"])
    now = str(datetime.now(UTC).replace(tzinfo=None))
    assert (
        read_contents(spark, target)
        == read_contents(spark, target, now)
        == {"a": "1", "b": "5"}
    )
    assert read_contents(spark, target, "2025-01-02") == {
        "a": "1",
        **dict.fromkeys("bcde", "0"),
    }


@pytest.fixture
def sources(tmp_path):
    feed_rows = [("1",), ("1",), ("{",), ("{",), (None,)]
    view_rows = [(1, "x"), (1, "y"), (None, "z")]
    import_rows = [(uri, "2", None, "s", None) for uri in ("1", "a", "A", "a", "")]
    return [
        {
            "name": name,
            "kind": kind,
            "source": write_parquet(tmp_path / name, rows, schema),
            **options,
        }
        for name, kind, rows, schema, options in (
            ("feed", "json", feed_rows, "payload string", {"collection": "feed"}),
            ("view", "view", view_rows, "id int, name string", {}),
            ("imports", "documents", import_rows, IMPORT_SCHEMA, {}),
        )
    ]


def test_load_sources_updates_ledger_and_resumes_after_failure(
    spark, store, sources, target, monkeypatch
):
    original_commit = Database.commit

    def fail_on_second_load(database, notes=None):
        if database.last_load["load_no"] == 2:
            raise ConnectionError("stopped")
        original_commit(database, notes)

    databases.create_database(spark, store, target)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Database, "commit", fail_on_second_load)
        sequences.load_sources(spark, target, sources)
    assert (
        read_documents(spark, target).count(),
        read_quarantine(spark, target).count(),
    ) == (7, 3)
    Database(spark, target).commit()

    audit_df = sequences.load_sources(spark, target, sources)
    assert collect_sorted(audit_df.drop("version", "committed_at")) == [
        (1, "feed", 2, 0, 0, 3, 7),
        (2, "view", 1, 0, 0, 1, 8),
        (3, "imports", 1, 2, 0, 1, 9),
    ]
    assert collect_sorted(read_ledger(spark, target))[1:] == collect_sorted(audit_df)
    assert set(collect_sorted(read_quarantine(spark, target).drop("record"))) == {
        (1, "feed", "bad_body"),
        (2, "view", "no_key"),
        (3, "imports", "no_key"),
    }
    after_view_df = databases.read_collection(spark, target, "all", after_load="view")
    assert collect_as_map(after_view_df, "uri", "content") == dict.fromkeys(
        "abcde", "0"
    )


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"kind": "csv"}, "needs a kind"),
        ({"name": "feed"}, "name of its own"),
        ({"x": 1}, "'x'"),
    ],
)
def test_invalid_load_config_is_rejected_before_any_load_runs(
    spark, sources, target, mistake, message
):
    with pytest.raises(ValueError, match=message):
        sequences.load_sources(spark, target, [*sources[:2], sources[2] | mistake])
    assert not Database(spark, target).exists()


def test_incremental_load_scans_once_and_keeps_null_and_duplicate_changes(
    spark, store, tmp_path, target
):
    edge_case_rows = [
        (None, "x", None, day(4), 11, False),
        ("undated", "y", [], None, 12, False),
        *LOG_ROWS[:2],
    ]
    filler_rows = [("other", None, None, day(1), -1, True)] * 5_000
    path = write_parquet(
        tmp_path / "log.parquet",
        [*LOG_ROWS, *edge_case_rows, *filler_rows],
        CHANGE_LOG_SCHEMA,
    )
    changes_df = spark.read.parquet(path).filter("seq > 0")
    databases.create_database(spark, store, target, history="month")
    assert (
        count_scanned_rows(spark, lambda: databases.apply_increment(changes_df, target))
        < 6_000
    )
    assert read_contents(spark, target) == {
        **LATEST_CONTENTS,
        None: "x",
        "undated": "y",
    }
    assert collect_sorted(read_change_log(spark, target)) == collect_sorted(changes_df)
    assert databases.apply_increment(changes_df.limit(0), target).n_docs == 6


def test_restore_keeps_tombstones_without_document_lookup(
    spark, store, tmp_path, target, monkeypatch
):
    databases.create_database(
        spark, store, live_path := str(tmp_path / "live"), history="month"
    )
    load(spark, live_path, LOG_ROWS * 2)
    monkeypatch.setattr(load_module, "excluding", lambda *_: pytest.fail("searched"))
    restored_df = databases.restore_instant(spark, live_path, "2025-01-05", target)
    assert (
        collect_sorted(restored_df, "uri", "content", "seq", "afterwards")
        == EXPECTED_AS_OF_DAY_5
    )
    assert collect_sorted(
        read_change_log(spark, target).filter("deleted"), "uri", "seq"
    ) == [("b", 3)]
