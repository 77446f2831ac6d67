"""Diff two versions of a database, at a cost proportional to the data written between them.

Files are immutable, so stored rows shared by both versions cannot differ and are skipped. History
does not need to be enabled.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from docferry.functions.columns import digest
from docferry.functions.tags import distinct_tags
from docferry.plans.filters import bloom_semi_join
from docferry.plans.literals import create_literal_df
from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.tables import DOCUMENT_SCHEMA

ADDED = "added"
REMOVED = "removed"
MODIFIED = "modified"


def diff_versions(before: Database, after: Database) -> DataFrame:
    """Return each changed `uri` with its `change`: `added`, `removed` or `modified` (body or tags).

    Documents that were only moved, compacted or rewritten unchanged are not reported. Bodies are
    compared by digest to avoid shuffling them.
    """
    return diff_documents(
        _read_rows_only_in(before, after), _read_rows_only_in(after, before)
    )


def diff_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Like `diff_versions`, but for any two document DataFrames that are unique by URI."""
    fingerprint = struct(digest("content").alias("body"), distinct_tags().alias("tags"))
    old = before.select("uri", fingerprint.alias("old"))
    new = after.select("uri", fingerprint.alias("new"))
    change = when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(MODIFIED)
    changed_df = old.join(new, "uri", "full").filter(~col("old").eqNullSafe(col("new")))
    return changed_df.select("uri", change.alias("change"))


def _read_rows_only_in(snapshot: Database, other: Database) -> DataFrame:
    """Read the rows of `snapshot` whose segment is absent from `other`, or that it supersedes."""
    other_deletes = {
        segment.folder: set(segment.hidden) for segment in other.segments(DOCUMENTS)
    }
    segments = snapshot.segments(DOCUMENTS)
    dfs = [create_literal_df(snapshot.spark, [], DOCUMENT_SCHEMA).limit(0)]
    if unshared := [
        segment for segment in segments if segment.folder not in other_deletes
    ]:
        dfs.append(snapshot.scan(*unshared))
    for segment in segments:
        if delete_dirs := other_deletes.get(segment.folder, set()) - set(
            segment.hidden
        ):
            uris = other.hidden_uris(*sorted(delete_dirs))
            dfs.append(
                bloom_semi_join(snapshot.scan(segment, uris=uris), uris, ["uri"])
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
