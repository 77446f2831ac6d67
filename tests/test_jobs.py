import json
from datetime import datetime
from pathlib import Path

import pytest

from docferry.jobs import analytics, migrations
from docferry.operators.collections import explode_collections
from docferry.sources.database import Database
from docferry.sources.json_lines import read_export, write_export
from docferry.sources.sinks import read_rejects
from docferry.sources.tables import (
    IMPORT_SCHEMA,
    STORE_SCHEMA,
    read_documents,
    read_table,
)
from tests.support import collect_as_map, create_df, collect_sorted, write_parquet

VIEW_SCHEMA = "id int, name string, modified timestamp_ntz"


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def read_contents(spark, path) -> dict[str, str]:
    return collect_as_map(read_documents(spark, path), "uri", "content")


class FailingDatabase(Database):
    """Database that fails on its second commit, after that step's data files have been written."""

    def commit(self, notes=None):
        if self.version == 1:
            raise ConnectionError("stopped")
        super().commit(notes)


def test_document_migration_is_idempotent(spark, tmp_path, target):
    store_path = write_parquet(
        tmp_path / "store.parquet",
        [(uri, "0", ["old"], "h", "s") for uri in "ab"],
        STORE_SCHEMA,
    )
    import_rows = [
        ("a", "{", "x", "s", day(9)),
        ("b", "1", "x", "s", None),
        ("c", "2", "", "s", None),
    ]
    source_path = write_parquet(tmp_path / "pairs.parquet", import_rows, IMPORT_SCHEMA)
    expected = [
        ("a", "0", ["old"]),
        ("b", "1", ["migrated", "x"]),
        ("c", "2", ["migrated"]),
    ]
    for expected_counts in ((1, 1, 1, 1), (0, 2, 1, 1)):
        assert (
            migrations.migrate_documents(spark, source_path, target, store_path)
            == expected_counts
        )
        assert (
            collect_sorted(
                read_documents(spark, target), "uri", "content", "collections"
            )
            == expected
        )
    assert collect_sorted(read_rejects(spark, target, IMPORT_SCHEMA)) == [
        (*import_rows[0], "bad_body")
    ]


def test_schema_migration_avoids_key_collisions_and_can_be_rerun(
    spark, tmp_path, target
):
    for name, rows in (
        ("left", [(1,)]),
        ("right", [(1,), (2,)]),
        ("log", [(1,), (1,)]),
    ):
        write_parquet(tmp_path / "db" / f"{name}.parquet", rows, "id int")
    source_path = str(tmp_path / "db")
    tables = ["left", "right", "log"]
    with pytest.raises(ValueError, match="first column of log is no key"):
        migrations.migrate_schema(spark, tables, target, source_path)
    migrations.migrate_schema(spark, tables, target, source_path, keyless=["log"])
    migrations.migrate_schema(spark, ["log"], target, source_path, keyless=["log"])
    uris = sorted(read_contents(spark, target))
    assert [uri for uri in uris if not uri.startswith("/log/")] == [
        "/left/1.json",
        "/right/1.json",
        "/right/2.json",
    ]
    assert len(uris) == 5


def test_export_partitions_by_host_and_limits_records_per_file(spark, target):
    rows = [
        (f"u{n}", "not\njson", ["t", None, "t"], "h1" if n else "h2", "s")
        for n in range(6)
    ]
    write_export(
        create_df(spark, rows, STORE_SCHEMA).coalesce(1), target, max_per_file=2
    )
    lines_by_file = {
        file: file.read_text().splitlines() for file in Path(target).glob("*/*.json")
    }
    assert sorted(
        (file.parent.name, len(lines)) for file, lines in lines_by_file.items()
    ) == [
        ("host=h1", 1),
        ("host=h1", 2),
        ("host=h1", 2),
        ("host=h2", 1),
    ]
    assert collect_sorted(read_export(spark, target)) == [row[:4] for row in rows]


def test_exports_empty_collection(spark, sample_dir, target):
    analytics.export_collection(spark, sample_dir, "no such collection", target)
    assert read_export(spark, target).collect() == []


def test_count_requires_database_and_collection(spark, sample_dir):
    for database, collection in (("", "invoice"), (sample_dir, "")):
        with pytest.raises(ValueError, match="needs both"):
            analytics.count_collection(spark, database, collection)
    assert analytics.count_collection(spark, sample_dir, "none").first() == (
        "none",
        None,
        0,
    )
