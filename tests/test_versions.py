from datetime import datetime

from docferry.operators.loading import upsert_by_uri
from docferry.operators.versions import (
    apply_change_log,
    compact_change_log,
    count_at_snapshot,
    snapshot_read,
)
from docferry.sources.tables import DOCUMENT_SCHEMA, read_store_and_log
from tests.support import to_multiset, documents, create_df, collect_sorted

INT_TS_LOG_SCHEMA = f"{DOCUMENT_SCHEMA}, ts int, seq bigint, deleted boolean"


def test_snapshot_collection_filter_never_matches_superseded_versions(spark):
    changes = [
        ("u", "1", ["a"], 1, 9, False),
        ("u", "2", ["b"], 2, 1, False),
        ("u", None, None, 3, 5, True),
    ]
    log_df = create_df(spark, changes, INT_TS_LOG_SCHEMA)
    store_df = documents(spark, {"u": "0"}, "a")
    snapshots = {
        (as_of, tag): [
            row.content for row in snapshot_read(log_df, as_of, tag, store_df).collect()
        ]
        for as_of in range(4)
        for tag in "ab"
    }
    assert {key: contents for key, contents in snapshots.items() if contents} == {
        (0, "a"): ["0"],
        (1, "a"): ["1"],
        (2, "b"): ["2"],
    }
    counts = [
        count_at_snapshot(store_df, log_df, "a", as_of).first().n_docs
        for as_of in range(4)
    ]
    assert counts == [1, 1, 0, 0]


def test_apply_change_log_is_idempotent(spark, awkward_dir):
    store_df, log_df = read_store_and_log(spark, awkward_dir)
    applied_df = apply_change_log(store_df, log_df)
    columns = ["uri", "content", "collections"]
    assert collect_sorted(
        apply_change_log(applied_df, log_df), *columns
    ) == collect_sorted(applied_df, *columns)


def test_compaction_preserves_snapshots_at_or_after_cutoff(spark, awkward_dir):
    store_df, log_df = read_store_and_log(spark, awkward_dir)
    cutoff = datetime(2025, 2, 15)
    compacted_df = compact_change_log(log_df, cutoff)
    assert compacted_df.count() < log_df.distinct().count()
    assert collect_sorted(compact_change_log(compacted_df, cutoff)) == collect_sorted(
        compacted_df
    )
    for as_of in (cutoff, datetime(2025, 3, 1)):
        assert collect_sorted(
            snapshot_read(compacted_df, as_of, store=store_df)
        ) == collect_sorted(snapshot_read(log_df, as_of, store=store_df))


def test_upsert_replaces_whole_documents_and_is_idempotent(spark):
    existing_df = documents(spark, {"u1": "1", "u2": "2"}, "old")
    incoming_df = documents(spark, {"u2": "20", "u3": "30"}, "new")
    merged_df = upsert_by_uri(existing_df, incoming_df)
    assert collect_sorted(merged_df) == [
        ("u1", "1", ["old"], "kept"),
        ("u2", "20", ["new"], "replaced"),
        ("u3", "30", ["new"], "inserted"),
    ]
    rerun_df = upsert_by_uri(merged_df, incoming_df)
    assert to_multiset(collect_sorted(rerun_df, "uri", "content")) == to_multiset(
        collect_sorted(merged_df, "uri", "content")
    )
