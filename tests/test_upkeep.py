"""Tests for database maintenance: reorganization, compaction, rebalancing, change listing and undo."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, struct

from docferry.jobs import databases, migrations, upkeep
from docferry.operators.rebalancing import plan_moves
from docferry.sources import upkeep as stored_upkeep
from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.layout import Layout
from docferry.sources.ledger import read_ledger
from docferry.sources.sinks import Sink
from docferry.sources.tables import (
    CHANGE_LOG_SCHEMA,
    STORE_SCHEMA,
    collection_scan,
    fetch_documents,
    read_documents,
)
from tests.support import (
    collect_as_map,
    day,
    documents,
    create_df,
    get_executed_plan,
    count_scanned_rows,
    collect_sorted,
)
from tests.test_layouts import N_DOCS, generate_documents


def apply(spark, target, load_name, *changes):
    """Apply (URI, body, day) changes as an incremental load. A body of None marks a delete."""
    rows = [
        (uri, body, body and ["all"], day(n), n, body is None)
        for uri, body, n in changes
    ]
    return databases.apply_increment(
        create_df(spark, rows, CHANGE_LOG_SCHEMA), target, load_name
    )


def read_contents(spark, target, **read_options) -> dict:
    return collect_as_map(
        read_documents(spark, target, **read_options), "uri", "content"
    )


def collect_placements(docs_df) -> dict:
    return collect_as_map(
        docs_df.select("uri", struct("host", "shard").alias("at")), "uri", "at"
    )


def test_reorganized_layout_enables_data_skipping_and_persists_across_loads(
    spark, target
):
    Sink(target).write(generate_documents(spark))
    apply(spark, target, "edit", ("/1", '{"n":-1}', 2), ("/2", None, 2))
    storage_stats = upkeep.reorganize_database(spark, target, True, 16, ["n:bigint"])
    assert storage_stats[:3] == (3, N_DOCS - 1, 1)

    apply(spark, target, "late", ("/2", '{"n":-2}', 1), ("/3", '{"n":-3}', 1))
    negative_df = databases.query_members(spark, target, "n < 0")
    assert collect_sorted(negative_df) == [
        ("/1", -1),
        ("/3", -3),
    ] and "LessThan(n,0)" in get_executed_plan(negative_df)
    for df in collection_scan(spark, target, "rare"), fetch_documents(
        spark, target, ["/1"]
    ):
        assert 0 < count_scanned_rows(spark, df.collect) < N_DOCS / 5
    assert read_ledger(spark, target).count() == 3


def test_changing_buckets_and_members_preserves_history(spark, target):
    layout = Layout(
        key_buckets=2, members={"a": "string", "b": "bigint"}, history="day"
    )
    initial_contents = {f"/{n}": f'{{"a":"{n}","b":1}}' for n in range(12)}
    Sink(target, layout=layout).write(documents(spark, initial_contents))
    apply(spark, target, "edit", ("/1", '{"a":"70"}', 2), ("/2", None, 4))
    upkeep.reorganize_database(
        spark, target, False, 7, ["a:bigint"], drop_members=["b"]
    )

    assert collect_sorted(databases.query_members(spark, target, "a > 10")) == [
        ("/1", 70),
        ("/11", 11),
    ]
    assert read_contents(spark, target, as_of="2025-01-01") == initial_contents
    databases.compact_history(spark, target, "2025-01-03")
    assert read_contents(spark, target, as_of="2025-01-03") == {
        **initial_contents,
        "/1": '{"a":"70"}',
    }


def test_invalid_requests_raise_and_leave_database_unchanged(spark, target):
    with pytest.raises(LookupError, match="no database"):
        upkeep.compact_database(spark, target)
    Sink(target, keep=["note"]).write(
        documents(spark, {"/a": 1}).withColumn("note", lit("x"))
    )
    for job, options, expected_error in [
        (upkeep.reorganize_database, {"members": ["Note:string"]}, "already stores"),
        (upkeep.reorganize_database, {"drop_members": ["note"]}, "declares no member"),
        (upkeep.rebalance_database, {}, "must be from 1"),
        (upkeep.rebalance_database, {"add": ["h"]}, "host/shard"),
        (
            upkeep.rebalance_database,
            {"add": ["h/1"], "retire": ["g"]},
            "no host or shard g",
        ),
        (upkeep.undo_load, {"name": "absent"}, "no load absent"),
    ]:
        with pytest.raises((LookupError, ValueError), match=expected_error):
            job(spark, target, **options)
    assert Database(spark, target).version == 1


def test_compaction_eliminates_read_joins_and_skips_large_unmodified_segments(
    spark, target, monkeypatch
):
    monkeypatch.setattr(stored_upkeep, "SMALL_SEGMENT_BYTES", 20_000)
    Sink(target).write(generate_documents(spark, 0, 5_000))
    Sink(target, mode="append").write(generate_documents(spark, 5_000, 10_000))
    for uri in "/1", "/2":
        update_df = documents(spark, {uri: 0}).withColumn("note", lit(uri))
        Sink(target, mode="upsert", keep=["note"]).write(update_df)
    before_df = read_documents(spark, target)
    unmodified_segment = Database(spark, target).segments(DOCUMENTS)[1]

    assert upkeep.compact_database(spark, target)[1:3] == (10_000, 3)
    after_df = read_documents(spark, target)
    segments = Database(spark, target).segments(DOCUMENTS)
    assert "Join" in get_executed_plan(before_df) and "Join" not in get_executed_plan(
        after_df
    )
    assert (
        collect_sorted(after_df) == collect_sorted(before_df)
        and unmodified_segment in segments
    )
    upkeep.compact_database(spark, target)
    assert Database(spark, target).segments(DOCUMENTS) == segments


def test_compaction_preserves_change_log_time_travel_range(spark, awkward_dir, target):
    migrations.compact_changes(spark, awkward_dir, target, "2025-02-01")
    contents_before = read_contents(spark, target, as_of="2025-02-15")
    upkeep.compact_database(spark, target)
    assert read_contents(spark, target, as_of="2025-02-15") == contents_before
    with pytest.raises(LookupError):
        read_documents(spark, target, as_of="2025-01-15")


def test_rebalances_skewed_retired_and_null_shards_with_minimal_moves(
    spark, cluster_like
):
    shards = [(f"h{n % 3}", f"s{n}") for n in range(11)]
    source_shards = [*shards[:8], ("old", "s0"), (None, None), ("h0", None)]
    sampled_shards = random.Random(3).choices(
        source_shards, [12, 3, 3, 2, 2, 1, 1, 1, 2, 1, 1], k=3_000
    )
    placements = {f"/{n}": shard for n, shard in enumerate(sampled_shards)}
    rows = [(uri, "", [], *shard) for uri, shard in placements.items()]

    moves = collect_placements(plan_moves(create_df(spark, rows, STORE_SCHEMA), shards))
    old_counts = Counter(sampled_shards)
    new_counts = Counter({**placements, **moves}.values())
    assert (
        set(new_counts) == set(shards)
        and max(new_counts.values()) - min(new_counts.values()) == 1
    )
    docs_per_shard, remainder = divmod(3_000, len(shards))
    max_unmoved = sum(min(old_counts[shard], docs_per_shard) for shard in shards)
    max_unmoved += min(
        remainder, sum(old_counts[shard] > docs_per_shard for shard in shards)
    )
    assert len(moves) == 3_000 - max_unmoved
    assert plan_moves(create_df(spark, [], STORE_SCHEMA), shards).collect() == []


def test_retired_host_is_excluded_from_history_and_later_loads(spark, target):
    rows = [(f"/{n}", str(n), ["all"], "old" if n < 8 else "h", "1") for n in range(10)]
    Sink(target, layout=Layout(True, 2, history="day")).write(
        create_df(spark, rows, STORE_SCHEMA)
    )
    apply(spark, target, "edit", ("/0", None, 2), ("/1", "11", 2))
    historical = read_contents(spark, target, as_of="2025-01-01")
    current = read_contents(spark, target)

    shard_sizes_df = upkeep.rebalance_database(
        spark, target, ["h/2", "g/1"], retire=["old"]
    )
    balanced_sizes = [("g", "1", 0, 3), ("h", "1", 2, 3), ("h", "2", 0, 3)]
    assert collect_sorted(shard_sizes_df) == [*balanced_sizes, ("old", "1", 7, 0)]
    assert (
        read_contents(spark, target, as_of="2025-01-01"),
        read_contents(spark, target),
    ) == (historical, current)
    placements = collect_placements(read_documents(spark, target, as_of="2025-01-01"))
    assert (
        placements["/8"] == placements["/9"] == ("h", "1")
        and placements["/0"].host != "old"
    )

    segments = Database(spark, target).segments(DOCUMENTS)
    upkeep.rebalance_database(spark, target)
    assert Database(spark, target).segments(DOCUMENTS) == segments
    apply(
        spark,
        target,
        "more",
        ("/0", "0", 3),
        *((f"/new/{n}", "0", 3) for n in range(40)),
    )
    new_placements = collect_placements(read_documents(spark, target))
    assert placements.items() <= new_placements.items() and {
        host for host, _ in new_placements.values()
    } == {"g", "h"}


def test_rebalance_adds_shards_to_unsharded_database(spark, target):
    Sink(target).write(documents(spark, {f"/{n}": n for n in range(4)}))
    shard_sizes_df = upkeep.rebalance_database(spark, target, ["h/1", "h/2"])
    assert collect_sorted(shard_sizes_df) == [
        ("h", "1", 0, 2),
        ("h", "2", 0, 2),
        (None, None, 4, 0),
    ]


def test_list_changes_scans_few_rows_for_small_loads_and_ignores_rewrites(
    spark, target
):
    Sink(target, load="first", layout=Layout(key_buckets=8)).write(
        generate_documents(spark)
    )
    apply(spark, target, "second", ("/1", "1", 1), ("/2", None, 1), ("/new", "2", 1))
    Sink(target, mode="upsert", load="third").write(generate_documents(spark, 1, 2))
    Sink(target, mode="upsert", load="same").write(generate_documents(spark, 5, 9))

    def collect_changes(*load_names) -> list:
        return collect_sorted(
            upkeep.list_changes(spark, target, *load_names), "uri", "change", "content"
        )

    actual = []
    expected = [("/2", "removed", None), ("/new", "added", "2")]
    assert (
        count_scanned_rows(spark, lambda: actual.extend(collect_changes("first")))
        < N_DOCS / 5
    )
    assert actual == expected
    assert collect_changes("first", "second") == [("/1", "modified", "1"), *expected]
    upkeep.compact_database(spark, target)
    assert collect_changes("first") == expected and collect_changes("third") == []


@pytest.mark.parametrize("layout", [Layout(), Layout(True, 2, {"n": "bigint"}, "day")])
def test_undo_load_preserves_later_changes(spark, target, layout):
    initial_contents = {
        "/edited": "1",
        "/deleted": "2",
        "/overtaken": "3",
        "/calm": "4",
    }
    Sink(target, layout=layout).write(documents(spark, initial_contents))
    bad_changes = (
        ("/edited", "10", 1),
        ("/deleted", None, 2),
        ("/overtaken", "30", 3),
        ("/new", "50", 4),
    )
    apply(spark, target, "bad", *bad_changes)
    apply(spark, target, "good", ("/overtaken", "31", 5))
    before_undo = read_contents(spark, target)
    expected_after_undo = {**initial_contents, "/overtaken": "31"}

    assert collect_sorted(upkeep.undo_load(spark, target, "bad")) == [
        ("/deleted", "removed", True),
        ("/edited", "modified", True),
        ("/new", "added", True),
        ("/overtaken", "modified", False),
    ]
    assert read_contents(spark, target) == expected_after_undo
    ledger_entry_df = read_ledger(spark, target).filter("load_name = 'undo bad'")
    assert collect_sorted(
        ledger_entry_df, "n_inserted", "n_replaced", "n_deleted", "n_docs"
    ) == [(1, 1, 1, 4)]
    if layout.history:
        assert read_contents(spark, target, as_of="2025-01-09") == before_undo
        assert read_contents(spark, target, as_of="9999-01-01") == expected_after_undo

    apply(spark, target, "delivered again", *bad_changes)
    assert read_contents(spark, target) == expected_after_undo
    upkeep.undo_load(spark, target, "undo bad")
    assert read_contents(spark, target) == before_undo


def test_undo_first_load_empties_database(spark, target):
    Sink(target, load="only").write(documents(spark, {"/a": 1}))
    assert collect_sorted(upkeep.undo_load(spark, target, "only")) == [
        ("/a", "added", True)
    ]
    assert collect_sorted(upkeep.undo_load(spark, target, "only")) == [
        ("/a", "added", False)
    ]
    assert read_contents(spark, target) == {}
