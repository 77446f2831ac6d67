"""Jobs that enforce validation rules on load and repair quarantined documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, array_union, col, lit, when

from docferry.functions.tags import has_tag
from docferry.jobs.migrations import PAIR_ORDER, edit_members, read_export_pairs
from docferry.operators.loading import (
    DOCUMENT_COLUMNS,
    deduplicate_by_uri,
    build_reject_records,
)
from docferry.operators.validation import Rules, explode_violations, with_violations
from docferry.plans.filters import excluding, bloom_semi_join
from docferry.plans.scratch import materialize, scratch_scope
from docferry.sources.database import CHANGES, DOCUMENTS, REJECTS, Database
from docferry.sources.deltas import diff_versions
from docferry.sources.ledger import read_quarantine, get_load_version
from docferry.sources.load import Load, LedgerEntry
from docferry.sources.rules import (
    BROKEN_RULE,
    parse_quarantined_documents,
    with_rule_violations,
    find_invalid_documents,
    to_quarantine_records,
)
from docferry.sources.sinks import RejectedRowsError
from docferry.sources.tables import collection_scan, build_history_metadata

SUPERSEDED = "overtaken"


@scratch_scope()
def enforce_rules(
    spark: SparkSession,
    database: str,
    collection: str,
    rules: Mapping,
    quarantine: bool = False,
) -> LedgerEntry:
    """Store validation rules for a collection so that every later load enforces them.

    `rules` use the same format as `validate` and replace the collection's existing rules. The job
    fails if a stored document violates them, unless `quarantine` is set, which quarantines all
    such documents in the same commit. That commit is a separately named load, whose rejects can be
    repaired with `retry-rejects`.
    """
    db = Database(spark, database)
    if not db.segments(DOCUMENTS) or db.segments(CHANGES):
        raise LookupError(
            f"{database} is no database, or has a log that must be applied first"
        )
    docs = collection_scan(spark, database, collection, version=db.version)
    invalid_docs = materialize(find_invalid_documents(docs, {collection: rules}))
    load = Load(db, f"rules of {collection} from version {db.version + 1}")
    if violation := explode_violations(invalid_docs).first():
        if not quarantine:
            raise RejectedRowsError(
                f"{invalid_docs.count()} stored documents break the rules, such as {violation.uri}: "
                f"{violation.problem} at {violation.json_pointer!r}"
            )
        load.remove(invalid_docs)
        load.reject(to_quarantine_records(invalid_docs))
    db.rules[collection] = dict(rules)
    return load.commit(None if violation else build_history_metadata(db, db, None))


def lift_rules(spark: SparkSession, database: str, collection: str) -> None:
    """Stop enforcing a collection's rules. Quarantined documents remain in quarantine."""
    db = Database(spark, database)
    if db.rules.pop(collection, None) is None:
        raise LookupError(f"{database} has no rules for {collection}")
    db.commit(build_history_metadata(db, db, None))


@scratch_scope()
def migrate_screened(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Mapping,
    collection: str | None = None,
    tag: str = "migrated",
    name: str | None = None,
) -> LedgerEntry:
    """Upsert (URI, content) pairs, quarantining those that violate a collection's rules.

    Pairs are filtered and deduplicated as in `migrate-documents`. `rules` use the same format as
    `validate` and apply to all pairs if no `collection` is given. Only the latest export of each
    URI is validated. If it fails, it is quarantined with its violations and the stored document is
    left unchanged, so a stale export is never loaded in its place.
    """
    incoming, rejects = read_export_pairs(spark, source, tag)
    docs = deduplicate_by_uri(incoming, PAIR_ORDER).withColumn(
        "original", col("content")
    )
    rules_apply = lit(True) if collection is None else has_tag(collection)
    return _validate_and_commit(
        Load(Database(spark, target), name or source), docs, rules, rules_apply, rejects
    )


@scratch_scope()
def retry_rejects(
    spark: SparkSession,
    database: str,
    name: str,
    rules: Mapping | None = None,
    drop: Sequence[str] = (),
    rename: Sequence[str] = (),
    assign: Sequence[str] = (),
) -> LedgerEntry:
    """Repair the documents that failed validation in a load, and upsert those that now pass.

    They must satisfy the database's rules and any additional `rules`. Edits use the same format as
    `transform`, and the source is not reread. A document that still fails stays in quarantine
    unedited, with the violations remaining after the repair. If its URI has changed since the load,
    it is marked `overtaken` and never loaded. The retry is recorded as a rerun of the load `name`.
    """
    db = Database(spark, database)
    if rules is None and not db.rules:
        raise ValueError(f"{database} has no rules of its own, so some must be given")
    db_at_load = Database(spark, database, get_load_version(spark, database, name))
    changed_uris = materialize(diff_versions(db_at_load, db).select("uri"))
    rejects = _read_rejects(db, name)
    quarantined = parse_quarantined_documents(rejects)
    superseded = build_reject_records(
        bloom_semi_join(quarantined, changed_uris, ["uri"]), lit(SUPERSEDED)
    )
    other_rejects = rejects.filter(col("reason") != BROKEN_RULE).union(superseded)
    retryable = excluding(quarantined, changed_uris, ["uri"]).withColumn(
        "original", col("content")
    )
    repaired = (
        edit_members(retryable, drop, rename, assign)
        if drop or rename or assign
        else retryable
    )
    return _validate_and_commit(
        Load(db, name), repaired, rules, lit(True), other_rejects
    )


def list_broken_rules(
    spark: SparkSession, database: str, name: str | None = None
) -> DataFrame:
    """List the rule violations of documents still in quarantine, optionally for a single load."""
    rejects = read_quarantine(spark, database)
    if name is not None:
        get_load_version(spark, database, name)
        rejects = rejects.filter(col("load_name") == name)
    return explode_violations(parse_quarantined_documents(rejects))


def _validate_and_commit(
    load: Load,
    docs: DataFrame,
    rules: Rules | None,
    rules_apply: Column,
    other_rejects: DataFrame,
) -> LedgerEntry:
    """Upsert the valid documents, quarantine the `original` content of the rest, and commit.

    A body is parsed only for the rules that apply to it, including the database's stored rules.
    """
    body, db_violations = col("body"), col("own")
    annotated = with_rule_violations(
        docs, load.database.rules, "own"
    ).withColumnRenamed("content", "body")
    violations = db_violations
    if rules is not None:
        annotated = with_violations(
            annotated.withColumn("content", when(rules_apply, body)), rules
        )
        violations = when(
            rules_apply, array_union(db_violations, "violations")
        ).otherwise(db_violations)
    annotated = annotated.withColumn("violations", violations)
    is_invalid = (array_size("violations") > 0).eqNullSafe(True)
    content = when(is_invalid, col("original")).otherwise(body).alias("content")
    validated = materialize(
        annotated.select("uri", content, "collections", "violations")
    )
    load.upsert(validated.filter(~is_invalid).select(*DOCUMENT_COLUMNS))
    load.reject(
        other_rejects.union(
            build_reject_records(validated, when(is_invalid, BROKEN_RULE))
        )
    )
    return load.commit()


def _read_rejects(database: Database, name: str) -> DataFrame:
    if not (segments := [s for s in database.segments(REJECTS) if s.load == name]):
        raise LookupError(
            f"{database.root.path} has no quarantine of a keyed load {name}"
        )
    return database.scan(*segments).select("reason", "record")
