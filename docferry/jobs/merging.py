"""Jobs that merge keyed documents, or per-document results, into an existing database."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from docferry.functions.encoding import to_typed_json
from docferry.functions.json import MemberPath, split_member_path
from docferry.operators.encoding import row_key
from docferry.operators.loading import (
    DOCUMENT_COLUMNS,
    NO_KEY,
    deduplicate_by_uri,
    build_reject_records,
)
from docferry.operators.rewriting import set_member
from docferry.operators.validation import NOT_OBJECT
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import materialize, scratch_scope
from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.jdbc import JdbcConnection, read_source
from docferry.sources.load import REPLACED, UPSERTED, Load
from docferry.sources.tables import fetch_documents, read_documents

NO_DOCUMENT = "no_document"


class MergeCounts(NamedTuple):
    inserted: int
    replaced: int
    kept: int
    rejected: int


class ResultCounts(NamedTuple):
    merged: int
    rejected: int


def merge_documents(
    database: Database,
    store: str | None,
    incoming: DataFrame,
    order_by: Sequence[str],
    rejects: DataFrame,
    name: str,
    metadata: Mapping[str, object] | None = None,
) -> MergeCounts:
    """Upsert documents into the database, seeding it from `store` if it has no documents yet.

    Only the latest record per URI is written. The records are committed atomically with the
    rejects of the load `name` and the metadata, so readers see the previous state until the
    commit. `store` is never modified.
    """
    existing = None
    if store and not database.segments(DOCUMENTS):
        database.take_after(Database(database.spark, store))
        existing = read_documents(database.spark, store)
    load = Load(database, name)
    load.upsert(
        deduplicate_by_uri(incoming, order_by).select(*DOCUMENT_COLUMNS), existing
    )
    load.reject(rejects)
    entry = load.commit(metadata)
    n_kept = entry.n_docs - entry.n_inserted - entry.n_replaced
    return MergeCounts(entry.n_inserted, entry.n_replaced, n_kept, entry.n_rejected)


def read_outcomes(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read all documents with their `outcome` in the last keyed load, or `kept` if not in it."""
    database = Database(spark, path, version)
    schemas = {
        segment.folder: segment.schema for segment in database.segments(UPSERTED)
    }
    segments = [
        replace(segment, schema=schemas.get(segment.folder, segment.schema))
        for segment in database.segments(DOCUMENTS)
    ]
    docs = database.scan(*segments)
    is_replaced = (
        col(REPLACED) if REPLACED in docs.columns else lit(None).cast("boolean")
    )
    outcome = (
        when(is_replaced, "replaced").when(~is_replaced, "inserted").otherwise("kept")
    )
    return docs.withColumn("outcome", outcome).drop(REPLACED)


def merge_results(
    spark: SparkSession,
    source: str,
    database: str,
    place: str,
    key: str | None = None,
    jdbc: JdbcConnection | None = None,
) -> ResultCounts:
    """Merge each row of a table into its matching document at the member path `place`.

    The join key, by default the first column, holds the document's URI. `place` is a path such as
    `ext.score`. Rows without a valid matching document are quarantined; reruns do not duplicate
    them.
    """
    results = read_source(spark, source, jdbc)
    return merge_into_documents(results, database, place, key, f"{source} at {place}")


@scratch_scope()
def merge_into_documents(
    results: DataFrame,
    path: str,
    place: MemberPath,
    key: str | None = None,
    name: str | None = None,
) -> ResultCounts:
    """Set the member `place` of each matching document to an object of the row's non-key columns.

    Results are deduplicated by key, keeping the one whose JSON sorts last. Only matching documents
    are read and written, and their tags, placement and stored columns are preserved.
    """
    spark, key = results.sparkSession, key or results.columns[0]
    database = Database(spark, path)
    if not database.segments(DOCUMENTS):
        raise LookupError(f"{path} is no database that results can be merged into")
    uri = row_key(results, key)
    encoded = results.filter(uri.isNotNull()).select(
        uri.alias("uri"),
        to_typed_json(
            col_name for col_name in results.columns if col_name != key
        ).alias("_result"),
        to_typed_json(results.columns).alias("_record"),
    )
    deduplicated = materialize(latest_per_key(encoded, ["uri"], ["_result"]))
    docs = fetch_documents(spark, path, deduplicated, database.version)
    joined = deduplicated.join(docs.withColumn("_found", lit(True)), "uri", "left")
    updated = materialize(set_member(joined, place, col("_result"), flag="_merged"))

    reason = when(col("_found"), NOT_OBJECT).otherwise(NO_DOCUMENT)
    unmerged = updated.filter(~col("_merged")).select(reason, "_record")
    load = Load(database, name or f"results at {'.'.join(split_member_path(place))}")
    load.upsert(
        updated.filter("_merged").drop("_result", "_record", "_found", "_merged")
    )
    load.reject(
        build_reject_records(results, when(uri.isNull(), NO_KEY)).union(unmerged)
    )
    entry = load.commit()
    return ResultCounts(entry.n_replaced, entry.n_rejected)
