"""Table maintenance that changes physical layout and shard placement, but not document content.

These operations are not loads, so they add nothing to the history or the load ledger. Besides the
documents, they cover the tombstones and the history's base snapshot, which share the same layout
and record the placement of deleted documents.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from docferry.operators.batches import PLACEMENT_COLUMNS
from docferry.operators.extraction import extract_fields
from docferry.operators.placement import Shard, place_documents
from docferry.operators.rebalancing import plan_moves
from docferry.plans.filters import excluding
from docferry.plans.literals import create_literal_df
from docferry.plans.scratch import materialize
from docferry.sources.database import BASE, DELETED, DOCUMENTS, Database, Segment
from docferry.sources.layout import Layout
from docferry.sources.superseding import ORIGIN, lookup_by_uris, supersede
from docferry.sources.tables import read_documents

SMALL_SEGMENT_BYTES = 128 << 20


def rewrite_layout(database: Database, layout: Layout) -> None:
    """Rewrite the URI-keyed tables in a new layout, extracting only new or changed fields."""
    old_fields = database.layout.members
    new_fields = layout.members
    if layout.history != database.layout.history:
        raise ValueError("Rearranging a database neither begins nor ends its history")
    stale_columns = [
        name for name in old_fields if old_fields[name] != new_fields.get(name)
    ]
    added_fields = {
        name: field
        for name, field in new_fields.items()
        if field != old_fields.get(name)
    }
    tables = {
        table: database.read(table).drop(*stale_columns)
        for table in _list_keyed_tables(database)
    }
    if conflicts := set(map(str.lower, added_fields)) & set(
        map(str.lower, tables[DOCUMENTS].columns)
    ):
        raise ValueError(
            f"The database already stores a column {', '.join(sorted(conflicts))}"
        )
    database.layout = layout
    for table, df in tables.items():
        output_df = (
            extract_fields(df, added_fields)
            if added_fields and table != DELETED
            else df
        )
        database.replace(table, _stage_segment(database, output_df))


def compact(database: Database) -> None:
    """Rewrite segments that contain superseded documents, and merge small segments.

    Afterwards, reads need no anti join to exclude superseded rows. Large segments without such rows
    are left as is. Without URI bucketing, only small segments are shuffled, into well-sized files.
    """
    for table in _list_keyed_tables(database):
        segments = database.segments(table)
        small = [s for s in segments if database.size(s) < SMALL_SEGMENT_BYTES]
        dirty = [s for s in segments if s.hidden and s not in small]
        clean = [s for s in segments if s not in small and s not in dirty]
        if dirty:
            dirty = [_stage_segment(database, database.scan(*dirty))]
        if len(small) > 1 or any(s.hidden for s in small):
            small = [_stage_segment(database, database.scan(*small).hint("rebalance"))]
        database.replace(table, *clean, *dirty, *small)


def rebalance(database: Database, shards: Iterable[Shard]) -> None:
    """Set the database's shards and redistribute documents evenly across them.

    As in an upsert, moved documents are rewritten and marked superseded in their old segments.
    Deleted URIs on a removed shard are reassigned, in case they are reinserted or restored.
    """
    shards = set(shards)
    docs = read_documents(database.spark, database.root.path, database.version)
    moves = materialize(plan_moves(docs, shards))
    _relocate_rows(database, DOCUMENTS, moves)
    history_tables = [
        table for table in _list_keyed_tables(database) if table != DOCUMENTS
    ]
    if orphaned_uris := _find_uris_on_shards(
        database, history_tables, database.shards - shards
    ):
        reassigned_df = place_documents(
            excluding(orphaned_uris, moves, ["uri"]), shards
        )
        moves = materialize(moves.unionByName(reassigned_df))
    for table in history_tables:
        _relocate_rows(database, table, moves)
    database.shards = shards


def _find_uris_on_shards(
    database: Database, tables: Iterable[str], shards: set[Shard]
) -> DataFrame | None:
    """Return the distinct URIs in `tables` placed on `shards`, or None if there cannot be any."""
    sharded_dfs = [
        df
        for df in map(database.read, tables)
        if set(PLACEMENT_COLUMNS) <= set(df.columns)
    ]
    if not sharded_dfs or not shards:
        return None
    placements = reduce(
        DataFrame.union, (df.select("uri", *PLACEMENT_COLUMNS) for df in sharded_dfs)
    )
    shards_df = broadcast(
        create_literal_df(database.spark, sorted(shards), "host string, shard string")
    )
    return (
        placements.join(shards_df, list(PLACEMENT_COLUMNS), "left_semi")
        .select("uri")
        .distinct()
    )


def _relocate_rows(database: Database, table: str, moves: DataFrame) -> None:
    matched_df = lookup_by_uris(database, table, moves)
    superseded_df = materialize(matched_df.select("uri", ORIGIN))
    if supersede(database, table, superseded_df):
        new_segment = _stage_segment(
            database, matched_df.drop(ORIGIN, *PLACEMENT_COLUMNS).join(moves, "uri")
        )
        database.replace(
            table, *(s for s in database.segments(table) if s.rows), new_segment
        )


def _list_keyed_tables(database: Database) -> list[str]:
    return [table for table in (DOCUMENTS, DELETED, BASE) if database.segments(table)]


def _stage_segment(database: Database, rows: DataFrame) -> Segment:
    return database.counted(database.stage_documents(rows))[0]
