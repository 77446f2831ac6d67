"""A single load into a database. Every job that modifies documents goes through `Load`.

This keeps the database consistent across any sequence of jobs: each write enforces the validation
rules, follows the layout, extracts the declared fields, assigns new documents to shards, appends to
the history, and is recorded in the ledger.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when

from docferry.functions.columns import digest
from docferry.operators.batches import PLACEMENT_COLUMNS
from docferry.operators.collections import Names, collection_filter
from docferry.operators.extraction import extract_fields
from docferry.operators.placement import place_documents, get_distinct_shards
from docferry.operators.versions import CHANGE_COLUMNS, CHANGE_ORDER
from docferry.plans.filters import excluding, bloom_semi_join
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import materialize
from docferry.plans.sizes import count_tables
from docferry.sources.database import (
    BASE,
    CHANGES,
    DELETED,
    DOCUMENTS,
    REJECTS,
    Database,
    Segment,
)
from docferry.sources.history import append_history, next_load_timestamp
from docferry.sources.rules import BROKEN_RULE, split_by_rules
from docferry.sources.superseding import ORIGIN, lookup_by_uris, supersede

log = logging.getLogger(__name__)

UPSERTED = "merged"
"""The segment written by the last keyed load, including its `REPLACED` column."""

REPLACED = "_replaced"

_ROUTE = "_table"
_INHERITED = (PLACEMENT_COLUMNS, CHANGE_ORDER)
_REJECT_COLUMNS = ("reason", "record", "load_no", "load_name")

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


class LedgerEntry(NamedTuple):
    """The ledger record of a load. Counts come from the written files, not from a query plan."""

    load_no: int
    load_name: str | None
    version: int
    committed_at: str
    n_inserted: int
    n_replaced: int
    n_deleted: int
    n_rejected: int
    n_docs: int


class Load:
    """Stage one batch of documents, plus any deletes and rejects, then `commit` them atomically."""

    def __init__(
        self, database: Database, name: str | None = None, format: str = "parquet"
    ):
        self.database = database
        self.name = name
        self._format = format
        self.number = (database.last_load or {}).get("load_no", 0) + 1
        self.rejected: list[Segment] = []
        self._refused: list[DataFrame] = []
        self._written: list[Segment] = []
        self._buried: Segment | None = None
        self._replaced: DataFrame | None = None
        self._withdrawn: DataFrame | None = None
        self._n_withdrawn = 0
        self._is_settled = False
        self._instant = (
            next_load_timestamp(database) if database.segments(BASE) else None
        )

    def start(
        self,
        snapshot: DataFrame,
        shards_from: DataFrame | None = None,
        settled: bool = False,
    ) -> None:
        """Overwrite the database with a snapshot. In a new database, this is load 0.

        Rows marked `deleted` are kept as tombstones, so older changes cannot restore them. Pass
        `settled` if no tombstone shares its URI with a document, to skip the check for overlaps.
        """
        database, self._is_settled = self.database, settled
        if database.segments(BASE):
            raise ValueError(
                f"{database.root.path} keeps a history, and cannot be started again"
            )
        self.number = self.number if database.version else 0
        self.withdraw()
        database.replace(DELETED)
        database.shards |= get_distinct_shards(shards_from or snapshot)
        self._write_versions(self._admitted(snapshot))

    def add(self, docs: DataFrame) -> None:
        """Append documents without checking for existing URIs."""
        self.database.shards |= get_distinct_shards(docs)
        self._write(self._admitted(docs))

    def add_checked(self, rows: DataFrame) -> None:
        """Append rows with a null `reason` and quarantine the `record` of the rest, in one pass.

        Existing rejects and documents are all retained.
        """
        is_rejected = col("reason").isNotNull()
        rows = self._signed(self._admitted(rows, exempt=is_rejected))
        self._quarantine(self._write(rows, (REJECTS, is_rejected, _REJECT_COLUMNS)))

    def upsert(self, docs: DataFrame, store: DataFrame | None = None) -> None:
        """Upsert documents by URI. The URIs in `docs` must be unique.

        A database with no documents yet is first seeded from `store`.
        """
        database = self.database
        is_new = not database.segments(DOCUMENTS)
        if is_new and store is None:
            return self.add(docs.withColumn(REPLACED, lit(False)))
        docs = self._admitted(docs) if database.rules else materialize(docs)
        uris = docs.select("uri")
        if is_new:
            database.shards |= get_distinct_shards(store)
            unchanged_docs = self._prepared(excluding(store, uris, ["uri"]))
            database.replace(DOCUMENTS, database.stage_documents(unchanged_docs))
            previous = bloom_semi_join(store, uris, ["uri"]).withColumn(
                ORIGIN, lit("store")
            )
        else:
            previous = self._previous(uris)
            self._supersede(previous)
        database.shards |= get_distinct_shards(docs)
        self._write(_inherit_metadata(docs.join(_known(previous), "uri", "left")))

    def apply(self, changes: DataFrame) -> None:
        """Apply writes and deletes. Per URI, the highest (`ts`, `seq`) wins in any arrival order.

        A write that fails validation is not applied and is left out of the history.
        """
        database, self._instant = self.database, None
        if not database.segments(DOCUMENTS):
            raise LookupError(f"{database.root.path} holds no documents to change")
        if database.segments(CHANGES):
            raise ValueError(
                f"{database.root.path} has a log that must be applied first"
            )
        changes = self._admitted(changes.select(*CHANGE_COLUMNS))
        if database.layout.history:
            changes = append_history(database, changes)
        latest_changes = materialize(latest_per_key(changes, ["uri"], CHANGE_ORDER))
        previous = self._previous(latest_changes)
        updates = latest_changes.join(_known(previous), "uri", "left")
        if _marker_column_name(CHANGE_ORDER) in updates.columns:
            is_stale = struct(*CHANGE_ORDER) <= col(_marker_column_name(CHANGE_ORDER))
            updates = updates.filter(~is_stale.eqNullSafe(True))
            previous = materialize(previous.join(updates, "uri", "left_semi"))
        self._write_versions(_inherit_metadata(updates))
        self._supersede(previous)

    def withdraw(self, collections: Names = None) -> None:
        """Delete earlier loads' documents in the given collections, or all of them by default."""
        database = self.database
        if not (segments := database.segments(DOCUMENTS)):
            return
        if collections or self._instant is not None:
            stored = collection_filter(
                database.scan(*segments, origin=ORIGIN), any_of=collections
            )
            self._withdrawn = materialize(_select_metadata_columns(stored))
        if collections:
            self._supersede(self._withdrawn)
        else:
            self._n_withdrawn += sum(
                segment.rows for segment in database.counted(*segments)
            )
            database.replace(DOCUMENTS)

    def remove(self, uris: DataFrame) -> None:
        """Delete stored documents by URI, keeping their placement and last change in tombstones."""
        self._withdrawn = materialize(
            _select_metadata_columns(lookup_by_uris(self.database, DOCUMENTS, uris))
        )
        self._supersede(self._withdrawn)
        if self._instant is None:
            self._bury(self.database.stage_documents(self._withdrawn.drop(ORIGIN)))

    def reject(self, records: DataFrame) -> None:
        """Quarantine (`reason`, `record`) rows, replacing those of an earlier run of this load."""
        database = self.database
        self.rejected = [replace(database.stage(self._signed(records)), load=self.name)]
        retained = (
            s
            for s in database.segments(REJECTS)
            if self.name is None or s.load != self.name
        )
        database.replace(REJECTS, *retained, *self.rejected)

    def finish(self) -> LedgerEntry:
        """Count the staged rows and include them in the database's next commit."""
        database = self.database
        if self._refused:
            self._quarantine_refused()
        database.merge_small(DOCUMENTS)
        segments = [*database.segments(DOCUMENTS), *self._written]
        uncounted = (database.scan(s) if s.rows is None else None for s in segments)
        rejected = database.scan(*self.rejected) if self.rejected else None
        n_replaced, n_rejected, *row_counts = count_tables(
            [self._replaced, rejected, *uncounted]
        )
        segments = [
            replace(s, rows=s.rows or n_rows) for s, n_rows in zip(segments, row_counts)
        ]
        n_written = sum(row_counts[len(row_counts) - len(self._written) :])
        # Drop empty segments, but keep one if the table is empty to preserve its schema.
        database.replace(DOCUMENTS, *([s for s in segments if s.rows] or segments[-1:]))
        if self._instant is not None:
            self._record_history()
        elif database.layout.history and not database.segments(BASE):
            database.replace(BASE, *database.segments(DOCUMENTS))
            self._record_history()
        entry = LedgerEntry(
            self.number,
            self.name,
            database.version + 1,
            datetime.now(UTC).replace(tzinfo=None).isoformat(" ", "seconds"),
            n_inserted=n_written - n_replaced,
            n_replaced=n_replaced,
            n_deleted=max(self._n_withdrawn - n_replaced, 0),
            n_rejected=n_rejected,
            n_docs=sum(segment.rows for segment in segments),
        )
        database.last_load = entry._asdict()
        return entry

    def commit(self, notes: Mapping[str, object] | None = None) -> LedgerEntry:
        """Atomically commit the documents, rejects, ledger entry and notes."""
        entry = self.finish()
        self.database.commit(notes)
        log.info("%s: %s", self.database.root.path, entry)
        return entry

    def _admitted(self, rows: DataFrame, exempt: Column | None = None) -> DataFrame:
        """Return the rows that pass the database's rules. `finish` quarantines the rest."""
        if not self.database.rules:
            return rows
        if exempt is None and "deleted" in rows.columns:
            exempt = col("deleted")
        valid_rows, rejects = split_by_rules(rows, self.database.rules, exempt)
        if rejects:
            self._refused.append(rejects)
        return valid_rows

    def _quarantine(self, rejects: Segment) -> None:
        self.database.merge_small(REJECTS)
        self.database.append(REJECTS, rejects)
        self.rejected.append(rejects)

    def _quarantine_refused(self) -> None:
        """Quarantine rows that failed validation, deduplicated across loads with this name."""
        database = self.database
        record_hash = digest("record").alias("mark")
        records = reduce(DataFrame.union, self._refused).distinct()
        if database.segments(REJECTS):
            is_own_reject = (col("reason") == BROKEN_RULE) & col(
                "load_name"
            ).eqNullSafe(self.name)
            existing_hashes = (
                database.read(REJECTS).filter(is_own_reject).select(record_hash)
            )
            records = (
                records.select("*", record_hash)
                .join(existing_hashes, "mark", "left_anti")
                .drop("mark")
            )
        # Tag the segment so that rerunning a keyed load replaces it along with its other rejects.
        load_name = next((segment.load for segment in self.rejected), None)
        self._quarantine(replace(database.stage(self._signed(records)), load=load_name))

    def _previous(self, uris: DataFrame) -> DataFrame:
        """Look up the location and last change of the given URIs. Tombstones have no `ORIGIN`."""
        matches = [lookup_by_uris(self.database, DOCUMENTS, uris)]
        if self.database.segments(DELETED):
            matches.append(lookup_by_uris(self.database, DELETED, uris).drop(ORIGIN))
        return materialize(reduce(_union, map(_select_metadata_columns, matches)))

    def _supersede(self, previous: DataFrame) -> None:
        active_rows = previous.filter(col(ORIGIN).isNotNull())
        self._n_withdrawn += supersede(self.database, DOCUMENTS, active_rows)

    def _prepared(self, docs: DataFrame) -> DataFrame:
        if fields := self.database.layout.members:
            docs = extract_fields(docs, fields)
        return place_documents(self._stamped(docs), self.database.shards)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        if self._instant is None:
            return rows
        return rows.withColumns({"ts": self._instant, "seq": lit(None).cast("bigint")})

    def _signed(self, records: DataFrame) -> DataFrame:
        name = lit(self.name).cast("string")
        return records.withColumns({"load_no": lit(self.number), "load_name": name})

    def _write_versions(self, rows: DataFrame) -> None:
        if "deleted" not in rows.columns:
            self._write(rows)
        else:
            self._bury(self._write(rows, (DELETED, col("deleted"), ["deleted"])))

    def _write(
        self,
        docs: DataFrame,
        side_output: tuple[str, Column, Sequence[str]] | None = None,
    ) -> Segment | None:
        """Stage documents, optionally routing some rows to a side output in the same pass.

        `side_output` holds the target table, the routing condition, and the columns to exclude from
        the documents. Returns the side output's segment, if any.
        """
        database = self.database
        rows = self._prepared(docs)
        side_segment = None
        if side_output is None:
            segment = database.stage_documents(rows, self._format)
        else:
            table, condition, side_only_columns = side_output
            routed = rows.withColumn(
                _ROUTE, when(condition, table).otherwise(DOCUMENTS)
            )
            rows = rows.drop(*side_only_columns)
            side_columns = (
                _select_metadata_columns(rows).columns
                if table == DELETED
                else side_only_columns
            )
            columns = {DOCUMENTS: rows.columns, table: side_columns}
            segment, side_segment = database.stage_routed(
                routed, _ROUTE, columns, self._format
            ).values()
        if REPLACED in rows.columns:
            database.replace(UPSERTED, segment)
            self._replaced = database.scan(segment).filter(REPLACED)
        self._written.append(
            replace(segment, schema=rows.drop(REPLACED).schema.toDDL())
        )
        return side_segment

    def _bury(self, tombstones: Segment) -> None:
        self.database.merge_small(DELETED)
        self.database.append(DELETED, tombstones)
        self._buried = tombstones

    def _record_history(self) -> None:
        """Append this load's writes and deletes to the history, skipping rows without a `ts`."""
        database, changes = self.database, []
        if self._written:
            changes.append(
                database.scan(*self._written).withColumn("deleted", lit(False))
            )
        if removed := self._withdrawn:
            removed = (
                excluding(removed, changes[0].select("uri"), ["uri"])
                if changes
                else removed
            )
            self._bury(database.stage_documents(self._stamped(removed.drop(ORIGIN))))
        if self._buried:
            tombstone_columns = {
                "content": lit(None).cast("string"),
                "deleted": lit(True),
            }
            tombstone_columns["collections"] = lit(None).cast("array<string>")
            tombstones = database.scan(self._buried)
            if changes and not removed and not self._is_settled:
                # A copied snapshot may hold both a tombstone and the document that superseded it.
                tombstones = excluding(tombstones, changes[0].select("uri"), ["uri"])
            changes.append(tombstones.withColumns(tombstone_columns))
        if changes and set(CHANGE_ORDER) <= set(changes[0].columns):
            append_history(database, reduce(_union, changes).filter(isnotnull("ts")))


def _select_metadata_columns(docs: DataFrame) -> DataFrame:
    names = ("uri", *PLACEMENT_COLUMNS, *CHANGE_ORDER, ORIGIN)
    return docs.select(*(name for name in names if name in docs.columns))


def _marker_column_name(names: Sequence[str]) -> str:
    return "_" + "_".join(names)


def _known(previous: DataFrame) -> DataFrame:
    """Aggregate per URI: whether it has an active document, its placement and its latest change."""
    is_active = col(ORIGIN).isNotNull()
    aggregates = []
    if set(PLACEMENT_COLUMNS) <= set(previous.columns):
        placement = struct(is_active, struct(*PLACEMENT_COLUMNS).alias("place"))
        aggregates.append(
            F.max(placement)["place"].alias(_marker_column_name(PLACEMENT_COLUMNS))
        )
    if set(CHANGE_ORDER) <= set(previous.columns):
        aggregates.append(
            F.max(struct(*CHANGE_ORDER)).alias(_marker_column_name(CHANGE_ORDER))
        )
    return previous.groupBy("uri").agg(bool_or(is_active).alias(REPLACED), *aggregates)


def _inherit_metadata(docs: DataFrame) -> DataFrame:
    """Fill in missing placement and change-order values from the joined `_known` columns."""
    columns = {REPLACED: coalesce(REPLACED, lit(False))}
    for names in (
        names for names in _INHERITED if _marker_column_name(names) in docs.columns
    ):
        for name in names:
            incoming = [col(name)] if name in docs.columns else []
            columns[name] = coalesce(*incoming, col(_marker_column_name(names))[name])
    return docs.withColumns(columns).drop(*map(_marker_column_name, _INHERITED))
