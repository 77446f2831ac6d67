from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.load import Load
from docferry.sources.tables import DOCUMENT_SCHEMA, read_documents, read_store_and_log
from tests.support import documents, settings, collect_sorted, write_parquet


def publish(spark, path, content_by_uri) -> Database:
    database = Database(spark, path)
    database.replace(DOCUMENTS, database.stage(documents(spark, content_by_uri)))
    database.commit()
    return database


def collect_uris(docs_df) -> list[str]:
    return [uri for (uri,) in collect_sorted(docs_df, "uri")]


def test_uncommitted_writes_are_invisible_to_other_readers(spark, target):
    publish(spark, target, {"a": 1})
    writer = Database(spark, target)
    writer.append(DOCUMENTS, writer.stage(documents(spark, {"b": 2})))
    assert collect_uris(writer.read()) == ["a", "b"]
    assert collect_uris(read_documents(spark, target)) == ["a"]
    writer.commit({"mark": 5})
    assert collect_uris(read_documents(spark, target)) == ["a", "b"]
    assert Database(spark, target).notes == {"mark": 5}


def test_uncommitted_initial_load_cannot_be_read(spark, target):
    Load(Database(spark, target)).add(documents(spark, {"a": 1}))
    with pytest.raises(LookupError, match="no table"):
        read_documents(spark, target)


def test_read_rejects_table_missing_document_columns(spark, tmp_path):
    other_path = write_parquet(tmp_path / "other.parquet", [("a",)], "uri string")
    with pytest.raises(LookupError, match="lacks content, collections"):
        read_documents(spark, other_path)


def test_reader_has_snapshot_isolation(spark, target):
    publish(spark, target, {"old": 1})
    snapshot_df = read_documents(spark, target)
    latest = publish(spark, target, {"new": 1})
    assert (
        collect_uris(snapshot_df)
        == collect_uris(Database(spark, target, version=1).read())
        == ["old"]
    )
    (unused_dir,) = latest.unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_table_can_be_overwritten_by_query_on_itself(spark, target):
    database = publish(spark, target, {"a": 1, "b": 2})
    database.replace(DOCUMENTS, database.stage(database.read().filter("uri = 'b'")))
    database.commit()
    assert collect_uris(read_documents(spark, target)) == ["b"]


def test_failed_write_leaves_table_intact(spark, target):
    database = publish(spark, target, {"a": 1})
    with pytest.raises(Exception, match="lost"):
        database.stage(
            database.read().withColumn("content", raise_error("lost").cast("string"))
        )
    assert collect_uris(read_documents(spark, target)) == ["a"]


def test_stale_writer_fails_on_commit_conflict(spark, target):
    publish(spark, target, {"a": 1})
    stale_writer = Database(spark, target)
    publish(spark, target, {"b": 1})
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert collect_uris(read_documents(spark, target)) == ["b"]


def test_resolves_multi_digit_latest_version(spark, target):
    database = publish(spark, target, {"a": 1})
    for _ in range(11):
        database.commit()
    assert Database(spark, target).version == 12


def test_rejects_write_to_non_empty_non_database_directory(spark, target):
    write_parquet(f"{target}/part.parquet", [("a", "1", [])], DOCUMENT_SCHEMA)
    with pytest.raises(FileExistsError, match="neither empty nor a database"):
        publish(spark, target, {"b": 1})
    with pytest.raises(FileExistsError, match="neither empty nor a database"):
        Database(spark, target).commit()
    assert collect_uris(read_documents(spark, target)) == ["a"]


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(LookupError, match="changes"):
        publish(spark, target, {"a": 1}).read("changes")


def test_missing_change_log_reads_as_empty(spark, target):
    publish(spark, target, {"a": 1})
    store_df, log_df = read_store_and_log(spark, target)
    assert (store_df.count(), log_df.count()) == (1, 0)


def test_corrupt_file_fails_read_despite_ignore_corrupt_files(spark, tmp_path):
    write_parquet(tmp_path / "good.parquet", [("a", "1", [])], DOCUMENT_SCHEMA)
    # Simulate corruption with bytes that are not valid Parquet.
    Path(tmp_path / "bad.parquet").write_bytes(b"torn")
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Exception
    ):
        read_documents(spark, str(tmp_path)).collect()
