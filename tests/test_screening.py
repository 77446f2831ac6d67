"""Test quarantining documents that fail validation and reloading them once repaired."""

import pytest

from docferry.jobs import screening, sequences
from docferry.sources.database import Database
from docferry.sources.ledger import read_quarantine
from docferry.sources.sinks import Sink
from docferry.sources.tables import IMPORT_SCHEMA, read_documents
from tests.support import collect_as_map, day, documents, collect_sorted, write_parquet

RULES = {"total": "number"}

# The validation errors in these documents are synthetic.
PAIRS = [
    ("/good", '{"total": 1}', "invoice", "s", day(1)),
    ("/misnamed", '{"total": 0}', "invoice", "s", day(1)),
    ("/misnamed", '{"sum":2}', "invoice", "s", day(2)),
    ("/text", '{"sum":"3"}', "invoice", "s", day(1)),
    ("/overtaken", '{"sum":4}', "invoice", "s", day(1)),
    ("/unruled", "[]", None, "s", day(1)),
    (None, "{}", "invoice", "s", day(1)),
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_parquet(tmp_path / "pairs.parquet", PAIRS, IMPORT_SCHEMA)


def test_documents_stay_quarantined_until_retry_passes_validation(
    spark, cluster_like, source, target
):
    def read_bodies() -> dict:
        return collect_as_map(read_documents(spark, target), "uri", "content")

    def read_violations() -> dict:
        return collect_as_map(
            screening.list_broken_rules(spark, target, "first"), "uri", "problem"
        )

    load_config = {
        "name": "first",
        "kind": "screened",
        "source": source,
        "rules": RULES,
    }
    summary_df = sequences.load_sources(
        spark, target, [{**load_config, "collection": "invoice"}]
    )
    assert collect_sorted(summary_df, "n_inserted", "n_rejected") == [(2, 4)]
    expected = {"/good": '{"total": 1}', "/unruled": "[]"}
    assert read_bodies() == expected
    assert read_violations() == dict.fromkeys(
        ["/misnamed", "/text", "/overtaken"], "missing"
    )

    Sink(target, mode="upsert").write(documents(spark, {"/overtaken": "5"}))
    screening.retry_rejects(spark, target, "first", RULES, rename=["sum=total"])
    expected |= {"/overtaken": "5", "/misnamed": '{"total":2}'}
    assert read_bodies() == expected and read_violations() == {"/text": "wrong_kind"}

    screening.retry_rejects(
        spark, target, "first", {"sum": {"kind": ["string", "number"]}}
    )
    assert read_bodies() == {**expected, "/text": '{"sum":"3"}'}
    assert collect_sorted(read_quarantine(spark, target), "reason") == [
        ("no_key",),
        ("overtaken",),
    ]


def test_rules_without_collection_apply_to_all_documents(spark, source, target):
    with pytest.raises(ValueError, match="kind"):
        screening.migrate_screened(spark, source, target, {"total": "money"})
    assert not Database(spark, target).exists()
    record = screening.migrate_screened(spark, source, target, RULES)
    assert (record.n_docs, record.n_rejected) == (1, 5)
