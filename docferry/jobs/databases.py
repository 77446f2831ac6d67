"""Jobs that create a database with a given layout, update it, query it and restore it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from docferry.functions.columns import as_list, column
from docferry.operators.collections import Selection, fetch_by_uri
from docferry.operators.extraction import parse_field_specs
from docferry.operators.versions import CHANGE_ORDER
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import scratch_scope
from docferry.sources import history
from docferry.sources.database import Database
from docferry.sources.layout import Layout
from docferry.sources.ledger import read_ledger, get_load_version
from docferry.sources.load import Load, LedgerEntry
from docferry.sources.sinks import Sink
from docferry.sources.tables import (
    collection_scan,
    fetch_documents,
    read_change_log,
    read_documents,
    read_parquet,
    read_versions,
)


def create_database(
    spark: SparkSession,
    source: str,
    target: str,
    by_collection: bool = False,
    key_buckets: int = 0,
    members: Sequence[str] = (),
    history: str | None = None,
) -> LedgerEntry:
    """Copy documents into a new database, with a layout that all later writes preserve.

    `by_collection` enables partition pruning for single-collection reads, and `key_buckets` for
    reads or writes of a few keys. Each `path:type` in `members` is stored as a typed column.
    `history` retains all versions, partitioned by day, week, month, quarter or year.
    """
    layout = Layout(by_collection, key_buckets, parse_field_specs(members), history)
    return copy_database(spark, source, target, layout)


@scratch_scope()
def copy_database(
    spark: SparkSession,
    source: str,
    target: str,
    layout: Layout | None = None,
    as_of: str | None = None,
) -> LedgerEntry:
    """Copy the current documents, or a point-in-time snapshot, by default in the source's layout.

    If the target retains history, its history starts at the copied snapshot.
    """
    source_db = Database(spark, source)
    target_db = Sink(target, layout=layout or source_db.layout).open(spark)
    target_db.shards |= source_db.shards
    snapshot = read_versions(spark, source, as_of).drop(*source_db.layout.members)
    load = Load(target_db, source if as_of is None else f"{source} as of {as_of}")
    # In a point-in-time snapshot, each URI is either a live document or a tombstone.
    load.start(
        snapshot, shards_from=read_documents(spark, source), settled=as_of is not None
    )
    if target_db.layout.history and "ts" in snapshot.columns:
        if horizon := as_of or snapshot.agg(F.max("ts").cast("string")).first()[0]:
            history.compact_history(target_db, horizon)
    return load.commit()


def load_changes(
    spark: SparkSession, source: str, target: str, name: str | None = None
) -> LedgerEntry:
    """Apply a table of upserts and deletes to a database, touching only the affected documents.

    Changes may arrive late, be duplicated, or be split across loads in any way.
    """
    return apply_increment(read_change_log(spark, source), target, name or source)


@scratch_scope()
def apply_increment(
    changes: DataFrame, target: str, name: str | None = None
) -> LedgerEntry:
    """Apply a DataFrame of upserts and deletes to a database. See `load_changes`."""
    load = Load(Database(changes.sparkSession, target), name)
    load.apply(changes)
    return load.commit()


@scratch_scope()
def compact_history(spark: SparkSession, database: str, horizon: str) -> None:
    """Drop versions not visible at or after `horizon`; earlier timestamps are then rejected."""
    db = Database(spark, database)
    if not db.layout.history:
        raise LookupError(f"{database} keeps no history")
    history.compact_history(db, horizon)
    db.commit()


def restore_instant(
    spark: SparkSession, database: str, as_of: str, target: str
) -> DataFrame:
    """Restore a point-in-time snapshot into a new database and list the restored documents.

    `afterwards` shows the later change that the restore reverts: `untouched`, `rewritten` or
    `deleted`. A timestamp outside the retained history is rejected. The source is not modified.
    """
    copy_database(spark, database, target, as_of=as_of)
    later_changes = read_change_log(spark, database, after=as_of).select(
        "uri", *CHANGE_ORDER, "deleted"
    )
    change_type = (
        when(col("deleted"), "deleted").otherwise("rewritten").alias("afterwards")
    )
    latest_changes = latest_per_key(later_changes, ["uri"], CHANGE_ORDER).select(
        "uri", change_type
    )
    restored = read_documents(spark, target).join(latest_changes, "uri", "left")
    return restored.fillna("untouched", ["afterwards"])


def read_collection(
    spark: SparkSession,
    database: str,
    collection: str | None = None,
    as_of: str | None = None,
    after_load: str | None = None,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """List a collection's documents, optionally as of a timestamp or right after a named load.

    They must also be in every collection in `all_of`, at least one in `any_of` and none in
    `none_of`.
    """
    version = (
        None if after_load is None else get_load_version(spark, database, after_load)
    )
    selection = Selection([*as_list(collection), *as_list(all_of)], any_of, none_of)
    return collection_scan(spark, database, selection, as_of, version)


def fetch(
    spark: SparkSession,
    database: str,
    uris: Sequence[str] = (),
    keys: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Look up documents by `uris`, or by the `uri` column of the `keys` table."""
    if bool(uris) == bool(keys):
        raise ValueError("A fetch needs either URIs or a table of keys")
    lookup_keys = uris or read_parquet(spark, keys)
    if as_of is not None:
        return fetch_by_uri(read_documents(spark, database, as_of=as_of), lookup_keys)
    return fetch_documents(spark, database, lookup_keys)


def query_members(
    spark: SparkSession,
    database: str,
    where: str,
    collection: str | None = None,
    bodies: bool = False,
    as_of: str | None = None,
) -> DataFrame:
    """Select the declared member columns of the documents that match a SQL predicate on them.

    The predicate is pushed down to the file scan. Bodies are not parsed, and are read only if
    `bodies` is set. Point-in-time queries are the exception: they extract members from the bodies.
    """
    db = Database(spark, database)
    if not db.layout.members:
        raise LookupError(f"{database} declares no members")
    docs = collection_scan(spark, database, collection, as_of, db.version)
    body_columns = ["content", "collections"] if bodies else []
    return docs.select("uri", *map(column, db.layout.members), *body_columns).filter(
        where
    )


def list_loads(spark: SparkSession, database: str) -> DataFrame:
    """List every load with its counts of inserted, replaced, deleted and rejected documents."""
    return read_ledger(spark, database).orderBy("load_no")
