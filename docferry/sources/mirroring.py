"""Sync a subset of a database's documents with a source by writing only the differences.

Unchanged documents are not rewritten, so they add nothing to the data files, the history or an
incremental export.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docferry.plans.filters import bloom_semi_join
from docferry.plans.scratch import materialize_split
from docferry.sources.deltas import REMOVED, diff_documents
from docferry.sources.load import Load


class TooManyDeletesError(ValueError):
    """Raised when a load would exceed its delete limit, e.g. because its source is truncated."""


def stage_sync(
    load: Load, stored: DataFrame, source: DataFrame, max_deletes: int | None = None
) -> None:
    """Stage the upserts and deletes that make the `stored` documents match `source`.

    The diff compares keys and digests; `source` is then read again to fetch the changed bodies.
    """
    changes = diff_documents(stored, source)
    deletes, upserts = materialize_split(changes, col("change") == REMOVED)
    if (
        deletes
        and max_deletes is not None
        and (n_removed := deletes.count()) > max_deletes
    ):
        raise TooManyDeletesError(
            f"{n_removed} documents would go, but only {max_deletes} may"
        )
    load.upsert(
        bloom_semi_join(source, upserts.select("uri"), ["uri"])
        if upserts
        else source.limit(0)
    )
    if deletes:
        load.remove(deletes)
