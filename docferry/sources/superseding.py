"""Delete documents from a database at a cost proportional to the number deleted."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docferry.plans.filters import excluding, bloom_semi_join
from docferry.sources.database import Database, Segment

REWRITE_SHARE = 0.25
SMALL_LOAD_SHARE = 0.05
MAX_HIDDEN_LISTS = 16

ORIGIN = "_segment"


def lookup_by_uris(database: Database, table: str, uris: DataFrame) -> DataFrame:
    """Return a table's rows for the given stored URIs, with each row's segment in `ORIGIN`."""
    keys = uris.select("uri")
    stored = database.scan(*database.segments(table), uris=keys, origin=ORIGIN)
    return bloom_semi_join(stored, keys, ["uri"])


def supersede(database: Database, table: str, deletes: DataFrame) -> int:
    """Delete the table rows identified by `uri` and `ORIGIN`, and return their count.

    Deleted URIs are recorded in per-segment delete lists. A segment is rewritten only once a quarter
    of its documents are deleted, and never by a small load if the database is bucketed by key.
    """
    delete_counts = dict(deletes.groupBy(ORIGIN).count().collect())

    def apply_deletes(segment: Segment) -> Segment:
        if segment.name not in delete_counts:
            return segment
        uris = deletes.filter(col(ORIGIN) == segment.name).select("uri")
        return _remove_segment_rows(
            database, segment, uris, delete_counts[segment.name]
        )

    database.replace(
        table, *map(apply_deletes, database.counted(*database.segments(table)))
    )
    return sum(delete_counts.values())


def _remove_segment_rows(
    database: Database, segment: Segment, deleted_uris: DataFrame, n_lost: int
) -> Segment:
    n_stored = segment.rows + segment.n_hidden
    n_remaining = segment.rows - n_lost
    skip_rewrite = (
        database.layout.key_buckets and n_lost < SMALL_LOAD_SHARE * n_remaining
    )
    if n_remaining <= (1 - REWRITE_SHARE) * n_stored and not skip_rewrite:
        stored = database.scan(segment)
        remaining = (
            excluding(stored, deleted_uris, ["uri"]) if n_remaining else stored.limit(0)
        )
        return replace(
            database.stage_documents(remaining, segment.format), rows=n_remaining
        )
    delete_lists = segment.hidden
    if len(delete_lists) >= MAX_HIDDEN_LISTS:
        deleted_uris = deleted_uris.union(database.hidden_uris(*delete_lists))
        delete_lists = ()
    delete_lists = (*delete_lists, database.stage_uris(deleted_uris))
    return replace(
        segment, hidden=delete_lists, rows=n_remaining, n_hidden=n_stored - n_remaining
    )
