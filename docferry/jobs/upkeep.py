"""Maintenance jobs for a live database: layout changes, compaction, rebalancing and rollback.

Each job commits one new version. Readers use the previous version while the job runs, and that
version remains readable afterwards.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from docferry.operators.batches import PLACEMENT_COLUMNS
from docferry.operators.collections import collection_filter
from docferry.operators.extraction import parse_field_specs
from docferry.operators.loading import DOCUMENT_COLUMNS
from docferry.operators.placement import Shard
from docferry.operators.versions import CHANGE_ORDER
from docferry.plans.filters import bloom_semi_join
from docferry.plans.scratch import materialize, scratch_scope
from docferry.sources import upkeep
from docferry.sources.database import CHANGES, DOCUMENTS, Database
from docferry.sources.deltas import ADDED, diff_versions
from docferry.sources.history import init_history, is_valid_timestamp
from docferry.sources.ledger import get_load_version
from docferry.sources.load import Load, LedgerEntry
from docferry.sources.mirroring import stage_sync
from docferry.sources.rules import find_invalid_documents
from docferry.sources.superseding import ORIGIN, lookup_by_uris
from docferry.sources.tables import (
    fetch_documents_as_of,
    fetch_documents,
    build_history_metadata,
    read_change_log,
    read_documents,
)


class StorageStats(NamedTuple):
    """Document storage statistics for one database version."""

    version: int
    n_docs: int
    n_segments: int
    n_bytes: int


def reorganize_database(
    spark: SparkSession,
    database: str,
    by_collection: bool = False,
    key_buckets: int | None = None,
    members: Sequence[str] = (),
    drop_members: Sequence[str] = (),
) -> StorageStats:
    """Change the layout of a database in place, preserving its history, ledger and rejects.

    The options match those of `create`; omitted options keep their current values. `members` adds
    columns or changes their types, `drop_members` lists columns to drop, and `key_buckets=0`
    disables bucketing.
    """
    with _maintenance_transaction(spark, database) as db:
        old_layout = db.layout
        if unknown := sorted(set(drop_members) - set(old_layout.members)):
            raise LookupError(f"{database} declares no member {', '.join(unknown)}")
        retained_members = {
            name: member
            for name, member in old_layout.members.items()
            if name not in drop_members
        }
        new_layout = replace(
            old_layout,
            by_collection=by_collection or old_layout.by_collection,
            key_buckets=old_layout.key_buckets if key_buckets is None else key_buckets,
            members={**retained_members, **parse_field_specs(members)},
        )
        upkeep.rewrite_layout(db, new_layout)
    return _get_storage_stats(db)


def keep_history(
    spark: SparkSession, database: str, period: str = "month"
) -> StorageStats:
    """Enable version history on an existing database, partitioned by `period`.

    The existing files become the base snapshot; only documents written as changes are copied into
    the history. Timestamps before the latest such change are still rejected.
    """
    with _maintenance_transaction(spark, database) as db:
        if db.layout.history or db.segments(CHANGES):
            raise ValueError(
                f"{database} has a history already, or a log to be applied first"
            )
        db.layout = replace(db.layout, history=period)
        init_history(db)
    return _get_storage_stats(db)


def compact_database(spark: SparkSession, database: str) -> StorageStats:
    """Merge small loads and purge superseded documents, so that reads are plain scans again."""
    with _maintenance_transaction(spark, database) as db:
        upkeep.compact(db)
    return _get_storage_stats(db)


def rebalance_database(
    spark: SparkSession,
    database: str,
    add: Sequence[str] = (),
    retire: Sequence[str] = (),
) -> DataFrame:
    """Rebalance shards with minimal data movement and return `n_before` and `n_after` per shard.

    `add` lists new shards as `host/shard`. `retire` lists shards in the same format, or whole
    hosts; these are drained and excluded from later loads. Rerunning the job moves no data.
    """
    with _maintenance_transaction(spark, database) as db:
        shards = db.shards | set(map(_parse_shard, add))
        names_by_shard = {shard: {shard[0], "/".join(shard)} for shard in shards}
        if unknown := sorted(set(retire).difference(*names_by_shard.values())):
            raise LookupError(f"{database} has no host or shard {', '.join(unknown)}")
        upkeep.rebalance(
            db, (shard for shard in shards if names_by_shard[shard].isdisjoint(retire))
        )

    def read_placements(version: int) -> DataFrame:
        docs = read_documents(spark, database, version)
        return docs.select(
            *PLACEMENT_COLUMNS, lit(version == db.version).alias("is_new")
        )

    counts = count_if(~col("is_new")).alias("n_before"), count_if("is_new").alias(
        "n_after"
    )
    return (
        read_placements(db.version - 1)
        .union(read_placements(db.version))
        .groupBy(*PLACEMENT_COLUMNS)
        .agg(*counts)
    )


def list_changes(
    spark: SparkSession, database: str, after_load: str, through_load: str | None = None
) -> DataFrame:
    """List the documents added, removed or modified since a load, with their new bodies and tags.

    This provides an incremental export and does not require history to be enabled.
    """
    end_version = (
        None
        if through_load is None
        else get_load_version(spark, database, through_load)
    )
    before = Database(spark, database, get_load_version(spark, database, after_load))
    after = Database(spark, database, end_version)
    if after.version < before.version:
        raise ValueError(f"{through_load} was loaded before {after_load}")
    changes = materialize(diff_versions(before, after))
    docs = fetch_documents(spark, database, changes.select("uri"), after.version)
    return changes.join(docs.select(*DOCUMENT_COLUMNS), "uri", "left")


def undo_load(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Revert the latest run of a named load, preserving changes made by later loads.

    Returns each affected document with its `change` and an `undone` flag. A document is not
    reverted if it has changed since, or if its previous version fails the database's validation
    rules. The revert is committed as a separate load, `undo NAME`, which can itself be undone. The
    original load keeps its ledger entry and rejects, and redelivering one of its changes does not
    reapply it.
    """
    version = get_load_version(spark, database, name)
    before, after, current = (
        Database(spark, database, v) for v in (version - 1, version, None)
    )
    changes = diff_versions(before, after)
    skipped_uris = diff_versions(after, current).select("uri")
    if current.rules and before.segments(DOCUMENTS):
        changes = materialize(changes)
        invalid_docs = find_invalid_documents(
            lookup_by_uris(before, DOCUMENTS, changes), current.rules
        )
        skipped_uris = skipped_uris.union(invalid_docs.select("uri")).distinct()
    changes = changes.join(skipped_uris.withColumn("undone", lit(False)), "uri", "left")
    changes = materialize(changes.fillna(True, ["undone"]))
    to_revert = changes.filter("undone")
    was_added = col("change") == ADDED
    with scratch_scope():
        load = Load(current, f"undo {name}")
        if before.segments(DOCUMENTS):
            previous_docs = lookup_by_uris(
                before, DOCUMENTS, to_revert.filter(~was_added)
            )
            load.upsert(
                previous_docs.drop(
                    ORIGIN, *PLACEMENT_COLUMNS, *CHANGE_ORDER, *before.layout.members
                )
            )
        load.remove(to_revert.filter(was_added))
        load.commit()
    return changes


@scratch_scope()
def rewind(
    spark: SparkSession, database: str, as_of: str, collection: str | None = None
) -> LedgerEntry:
    """Restore a database, or one of its collections, in place to its state at `as_of`.

    Restoring a collection covers every document that belongs to it now or did at `as_of`; all
    others keep their later changes. Only URIs changed since then are looked up. The restore is
    committed as a separate load, so the replaced versions stay in the history and `undo-load` can
    revert it.
    """
    db = Database(spark, database)
    if not db.layout.history:
        raise LookupError(f"{database} keeps no history")
    if not is_valid_timestamp(db, as_of):
        raise ValueError(f"{as_of!r} is no instant")
    changed_uris = materialize(
        read_change_log(spark, database, after=as_of).select("uri").distinct()
    )
    snapshot = fetch_documents_as_of(spark, database, changed_uris, as_of)
    snapshot = materialize(
        snapshot.drop(*PLACEMENT_COLUMNS, *CHANGE_ORDER, *db.layout.members)
    )
    current = lookup_by_uris(db, DOCUMENTS, changed_uris)
    if collection is not None:
        memberships = snapshot.select("uri", "collections").union(
            current.select("uri", "collections")
        )
        scope = materialize(collection_filter(memberships, collection).select("uri"))
        snapshot = bloom_semi_join(snapshot, scope, ["uri"])
        current = bloom_semi_join(current, scope, ["uri"])
    load = Load(db, f"rewind of {collection or 'all documents'} to {as_of}")
    stage_sync(load, current, snapshot)
    return load.commit()


@contextmanager
def _maintenance_transaction(spark: SparkSession, path: str) -> Iterator[Database]:
    """Open a database and commit the block's changes, preserving its time-travel range."""
    db = Database(spark, path)
    if not db.segments(DOCUMENTS):
        raise LookupError(f"{path} is no database that loads have written")
    history_metadata = build_history_metadata(db, db, None)
    with scratch_scope():
        yield db
        db.commit(history_metadata)


def _get_storage_stats(database: Database) -> StorageStats:
    segments = database.counted(*database.segments(DOCUMENTS))
    n_docs = sum(segment.rows for segment in segments)
    return StorageStats(
        database.version, n_docs, len(segments), database.size(*segments)
    )


def _parse_shard(name: str) -> Shard:
    host, separator, shard = name.partition("/")
    if not separator:
        raise ValueError(f"A shard is written as host/shard, unlike {name!r}")
    return host, shard
