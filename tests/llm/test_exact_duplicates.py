import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from docferry.llm import exact_duplicates as module
from docferry.llm.exact_duplicates import (
    DuplicateIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.support import TEXT_SCHEMA, create_documents_df
from tests.support import create_df, collect_sorted, write_parquet

DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def expected_decisions(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    decisions = [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    return sorted(decisions, key=repr)


def test_normalization_only_collapses_ascii_whitespace(spark, cluster_like):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "\na b",
        "a b",
        "A b",
        "a b ",
        None,
        "",
        " ",
    ]
    texts += ["hot"] * 300
    result = exact_duplicates(create_documents_df(spark, texts)).cache()
    assert collect_sorted(result, *DECISION_COLUMNS) == expected_decisions(
        enumerate(texts)
    )
    digests = dict(result.select("doc_id", "text_sha256").collect())
    assert digests[1] == hashlib.sha256(b"a b").hexdigest()
    assert digests[8] == hashlib.sha256(b"").hexdigest()


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (7, "b"), (None, "c"), (None, "c")]
    deduplicated_df = drop_exact_duplicates(create_df(spark, rows, TEXT_SCHEMA))
    assert collect_sorted(deduplicated_df) == [(7, "a"), (7, "b"), (None, "c")]


def test_state_survives_restart_and_updates_are_idempotent(spark, tmp_path):
    source = str(tmp_path / "arrivals")
    index_dir = str(tmp_path / "index")
    first_batch = [(5, "a"), (6, "b"), (7, "a")]
    second_batch = [(1, "b"), (8, "a"), (9, "c")]
    write_parquet(f"{source}/1.parquet", first_batch, TEXT_SCHEMA)
    DuplicateIndex(spark, source, TEXT_SCHEMA, index_dir).update()
    write_parquet(f"{source}/2.parquet", second_batch, TEXT_SCHEMA)
    index = DuplicateIndex(spark, source, TEXT_SCHEMA, index_dir)
    assert collect_sorted(index.decisions(), *DECISION_COLUMNS) == expected_decisions(
        first_batch
    )
    index.update()
    index.update()
    assert collect_sorted(index.decisions(), *DECISION_COLUMNS) == expected_decisions(
        first_batch + second_batch
    )
    assert any((tmp_path / "index").rglob("*.sst"))


def test_incremental_update_reads_only_new_rows_and_group_representatives(
    spark, tmp_path
):
    source = tmp_path / "arrivals ü"
    index = DuplicateIndex(spark, str(source), TEXT_SCHEMA, str(tmp_path / "index"))
    write_parquet(source / "witnesses.parquet", [(5, "a"), (6, "b")], TEXT_SCHEMA)
    write_parquet(source / "other.parquet", [(7, "x"), (8, "x"), (9, "a")], TEXT_SCHEMA)
    assert collect_sorted(index.update().filter("NOT kept"), "doc_id", "keep_id") == [
        (8, 7),
        (9, 5),
    ]
    # Corrupt the file so that any attempt to read it fails.
    (source / "other.parquet").write_bytes(b"torn")
    write_parquet(source / "new.parquet", [(1, "b"), (10, "a"), (11, "c")], TEXT_SCHEMA)
    decisions = collect_sorted(index.update(), *DECISION_COLUMNS)
    assert decisions == [(1, 1, 2, True), (10, 5, 3, False), (11, 11, 1, True)]
    assert collect_sorted(index.decisions().filter("kept"), "doc_id") == [
        (1,),
        (11,),
        (5,),
        (7,),
    ]


def test_next_update_recovers_from_failed_collision_check(spark, tmp_path, monkeypatch):
    def length_digest(text):
        return length(text).cast("string").cast("binary")

    source = tmp_path / "arrivals"
    rows = [(5, "aa"), (1, "bb"), (7, "aa"), (8, "bb")]
    index = DuplicateIndex(
        spark, str(source), TEXT_SCHEMA, str(tmp_path / "index"), length_digest
    )
    write_parquet(source / "1.parquet", rows[:2], TEXT_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(module, "_digests_of_different_texts", None)
        index.update()
    with pytest.raises(RuntimeError, match="did not finish"):
        index.decisions()
    write_parquet(source / "2.parquet", rows[2:], TEXT_SCHEMA)
    assert collect_sorted(index.update(), *DECISION_COLUMNS) == expected_decisions(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, cluster_like):
    rows = list(enumerate(["aa", "bb", "aa", "bb", "cc", "x", "x", "long"]))
    source = write_parquet(tmp_path / "docs.parquet", rows, TEXT_SCHEMA)

    def length_digest(text):
        return length(text).cast("string").cast("binary")

    index = DuplicateIndex(
        spark, source, TEXT_SCHEMA, str(tmp_path / "index"), length_digest
    )
    index.update()
    assert collect_sorted(index.decisions(), *DECISION_COLUMNS) == expected_decisions(
        rows
    )


def test_session_state_store_provider_is_unchanged(spark):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(config_key)
    exact_duplicates(create_documents_df(spark, ["a"]))
    assert spark.conf.get(config_key) == original_provider
