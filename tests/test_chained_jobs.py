"""Tests for jobs that run sequentially against the same database."""

import pytest

from docferry.jobs import analytics, migrations
from docferry.jobs.merging import read_outcomes
from docferry.operators.collections import shard_balance
from docferry.sources import superseding
from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.sinks import Sink, save_rows
from docferry.sources.tables import (
    CHANGE_LOG_SCHEMA,
    STORE_SCHEMA,
    collection_scan,
    read_change_log,
    read_documents,
)
from tests.support import (
    day,
    create_df,
    get_executed_plan,
    collect_sorted,
    write_parquet,
)

VIEW_SCHEMA = "id int, name string, modified timestamp_ntz"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def dump(tmp_path):
    store_rows = [(f"/{n}", "{}", ["all"], f"h{n % 2}", "s") for n in range(10)]
    log_rows = [
        ("/0", "1", ["all"], day(2), 1, False),
        ("/1", None, None, day(3), 2, True),
        ("/new", "2", ["all"], day(5), 3, False),
        ("/newer", "3", ["all"], day(7), 4, False),
    ]
    write_parquet(tmp_path / "dump/doc_store.parquet", store_rows, STORE_SCHEMA)
    write_parquet(tmp_path / "dump/doc_changes.parquet", log_rows, CHANGE_LOG_SCHEMA)
    return str(tmp_path / "dump")


def count(spark, database, as_of=None, version=None):
    return (
        analytics.count_collection(spark, database, "all", as_of, version)
        .first()
        .n_docs
    )


def measure_bytes_added(spark, target, job):
    """Run the job and return the number of bytes it adds to the segments directory."""
    segments_dir = Database(spark, target).root / "segments"
    size_before = segments_dir.size()
    job()
    return segments_dir.size() - size_before


def test_as_of_query_is_correct_within_retained_history_and_raises_before_it(
    spark, dump, tmp_path
):
    compacted = str(tmp_path / "compacted")
    applied = str(tmp_path / "applied")
    migrations.compact_changes(spark, dump, compacted, "2025-01-04")
    migrations.apply_changes(spark, compacted, applied)
    assert [count(spark, dump, f"2025-01-0{n}") for n in (1, 4, 6, 7)] == [
        10,
        9,
        10,
        11,
    ]
    assert [count(spark, compacted, f"2025-01-0{n}") for n in (4, 6, 7)] == [9, 10, 11]
    assert count(spark, applied, "2025-01-07") == 11
    for database, expired_as_of in ((compacted, "2025-01-03"), (applied, "2025-01-06")):
        with pytest.raises(LookupError, match="no history"):
            analytics.query_collection(spark, database, ["a:int"], as_of=expired_as_of)


def test_compacts_standalone_change_log(spark, dump, target):
    migrations.compact_changes(
        spark, f"{dump}/doc_changes.parquet", target, "2025-01-04"
    )
    assert collect_sorted(read_change_log(spark, target), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_reads_earlier_version(spark, target):
    save_rows(spark.range(3), target, "all", unique=True)
    save_rows(spark.range(2, 9), target, "all", unique=True, mode="upsert")
    assert [count(spark, target, version=version) for version in (1, 2, None)] == [
        3,
        9,
        9,
    ]


def test_delete_lists_are_merged_and_eventually_applied(spark, target, monkeypatch):
    monkeypatch.setattr(superseding, "MAX_HIDDEN_LISTS", 2)
    save_rows(spark.range(16), target, "old", unique=True)
    delete_list_counts = []
    for n in range(4):
        save_rows(spark.range(n, n + 1), target, "new", unique=True, mode="upsert")
        database = Database(spark, target)
        delete_list_counts.append(len(database.segments(DOCUMENTS)[0].hidden))
        assert collect_sorted(collection_scan(spark, target, "old"), "uri") == sorted(
            (str(remaining_id),) for remaining_id in range(n + 1, 16)
        )
        referenced_paths = [
            path for segment in database.segments(DOCUMENTS) for path in segment.hidden
        ]
        assert not any(
            path.endswith(tuple(referenced_paths)) for path in database.unused_folders()
        )
    assert delete_list_counts == [1, 2, 1, 0]


def test_collection_scan_pushes_down_tag_signature_filter(spark, target):
    many_tags = [f"t{n}" for n in range(40)]
    tag_sets = [
        ["a"],
        ["b"],
        ["b", "a", "a"],
        ["c", None],
        None,
        [*many_tags, "a"],
        ["é/=%"],
    ]
    rows = [(str(n), "{}", tag_set, "h", "s") for n, tag_set in enumerate(tag_sets)]
    Sink(target, by_collection=True).write(create_df(spark, rows, STORE_SCHEMA))

    result_df = collection_scan(spark, target, "a")
    assert result_df.columns == ["uri", "content", "collections", "host", "shard"]
    assert "PushedFilters: [IsNotNull(tag_signature.bit_" in get_executed_plan(
        result_df
    )
    assert collect_sorted(result_df, "uri") == [("0",), ("2",), ("5",)]
    assert Database(spark, target).read(DOCUMENTS, "a").count() == 3
    assert collect_sorted(collection_scan(spark, target, "é/=%"), "uri") == [("6",)]
    assert read_documents(spark, target).count() == len(rows)
