"""Schemas for document tables and their inputs, and readers that apply those schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, lit
from pyspark.sql.types import StructType

from docferry.functions.columns import as_list
from docferry.operators.collections import (
    CollectionFilter,
    Selection,
    collection_filter,
    fetch_by_uri,
)
from docferry.operators.extraction import extract_fields
from docferry.operators.versions import timestamp_literal, get_latest_versions
from docferry.plans.filters import bloom_semi_join, bloom_prefilter
from docferry.plans.literals import create_literal_df
from docferry.sources.database import (
    BASE,
    CHANGES,
    DELETED,
    DOCUMENTS,
    SETTLED,
    STRICT_READ,
    Database,
)
from docferry.sources.history import get_history_horizon, read_history
from docferry.sources.layout import Uris
from docferry.sources.replica import Replica

DOCUMENT_SCHEMA = "uri string, content string, collections array<string>"
STORE_SCHEMA = f"{DOCUMENT_SCHEMA}, host string, shard string"
CHANGE_LOG_SCHEMA = f"{DOCUMENT_SCHEMA}, ts timestamp_ntz, seq bigint, deleted boolean"
FEED_SCHEMA = "payload string, source string, received_at timestamp_ntz"
IMPORT_SCHEMA = "uri string, content string, collection string, source string, exported_at timestamp_ntz"
REQUEST_SCHEMA = "request_id bigint, uri string, as_of timestamp_ntz"

# File names of the document and change log tables in a database dump.
_DUMP_FILE_NAMES = {DOCUMENTS: "doc_store.parquet", CHANGES: "doc_changes.parquet"}
_HISTORY = "history"


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table with the given or inferred schema. A corrupt file fails the read."""
    return spark.read.load(path, "parquet", schema, **STRICT_READ)


def table_path(directory: str, name: str) -> str:
    """Return the path of the named table in a directory of Parquet tables."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, directory: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the named table from a directory of Parquet tables."""
    return read_parquet(spark, table_path(directory, name), schema)


def read_documents(
    spark: SparkSession,
    location: str,
    version: int | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Read the current documents, or a snapshot at an earlier commit version or timestamp.

    The location is a database or replica written by this library, a dump directory containing
    `doc_store.parquet`, or a Parquet table of documents. `host` and `shard` are null if the source
    does not store them. Raises `LookupError` if its history does not cover `as_of`.
    """
    return collection_scan(spark, location, None, as_of, version)


def collection_scan(
    spark: SparkSession,
    location: str,
    collection: CollectionFilter,
    as_of: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Read the documents in a collection or `Selection`, with their URI, content and collections.

    If the database is clustered by collection, pages of other collections are skipped. With
    `as_of`, this data skipping applies to the base snapshot but not to the change log.
    """
    database = Database(spark, location, version)
    if as_of is None:
        docs = _read_table(database, DOCUMENTS, STORE_SCHEMA, collection)
    else:
        docs = (
            _read_versions_as_of(database, as_of, collection)
            .filter(~col("deleted"))
            .drop("deleted")
        )
        docs = (
            extract_fields(docs, fields)
            if (fields := database.layout.members)
            else docs
        )
    return collection_filter(docs, *Selection.of(collection))


def fetch_documents(
    spark: SparkSession, location: str, uris: Uris, version: int | None = None
) -> DataFrame:
    """Look up documents by a list of URIs or a DataFrame's `uri` column, returning each once.

    If the database is bucketed by URI, only the matching buckets are read.
    """
    uris = uris if isinstance(uris, DataFrame) else as_list(uris)
    docs = _read_table(
        Database(spark, location, version), DOCUMENTS, STORE_SCHEMA, uris=uris
    )
    return fetch_by_uri(docs, uris)


def fetch_documents_as_of(
    spark: SparkSession, location: str, uris: DataFrame, as_of: str
) -> DataFrame:
    """Look up the documents for a materialized DataFrame of `uris` as of a timestamp.

    Bloom filters drop nearly all unrelated versions before the shuffle. `host`, `shard` and
    extracted fields are populated only where the base snapshot has them.
    """
    store, log = read_store_and_log(spark, location, as_of)
    prior_changes = bloom_prefilter(
        log.filter(col("ts") <= timestamp_literal(log, as_of)), uris, ["uri"]
    )
    latest_df = get_latest_versions(
        bloom_semi_join(store, uris, ["uri"]), prior_changes
    )
    return fetch_by_uri(latest_df.filter(~col("deleted")).drop("deleted"), uris)


def read_versions(
    spark: SparkSession, location: str, as_of: str | None = None
) -> DataFrame:
    """Like `read_documents`, but include any retained tombstones as rows flagged `deleted`."""
    database = Database(spark, location)
    return (
        _read_documents_with_tombstones(database)
        if as_of is None
        else _read_versions_as_of(database, as_of)
    )


def read_change_log(
    spark: SparkSession, location: str, after: str | None = None
) -> DataFrame:
    """The changes in a database, a dump folder's `doc_changes.parquet`, or a Parquet table.

    With `after`, only those since that instant, of which a database without a log has none.
    """
    database = Database(spark, location)
    if database.layout.history:
        return read_history(database, after=after) or _empty_change_log(spark)
    if after is None:
        return _read_table(database, CHANGES, CHANGE_LOG_SCHEMA)
    log = (
        _read_pending_changes(database)
        if database.exists()
        else read_change_log(spark, location)
    )
    return log.filter(col("ts") > timestamp_literal(log, after))


def read_store_and_log(
    spark: SparkSession,
    location: str,
    as_of: str | None = None,
    collection: str | None = None,
    version: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the base snapshot and change log needed to reconstruct the current or `as_of` state.

    Raises `LookupError` if the history does not cover `as_of`. The snapshot may omit documents
    outside `collection`.
    """
    return _read_store_and_pending_log(
        Database(spark, location, version), as_of, collection
    )


def has_documents(database: Database) -> bool:
    """Return True for a database, replica or dump with documents, False for a bare table or log."""
    segments = database.segments(DOCUMENTS) or database.segments(SETTLED)
    return bool(segments or _find_dump_path(database, DOCUMENTS))


def build_history_metadata(
    source: Database, target: Database, start: str | None
) -> dict:
    """Build metadata for a commit whose tables can reconstruct the source's state from `start` on.

    Loads are not timestamped, so the metadata is valid only until the next commit.
    """
    source_bounds = None if source.layout.history else _get_history_lower_bounds(source)
    lower_bounds = (
        None if source_bounds is None else [*source_bounds, *filter(None, [start])]
    )
    return {_HISTORY: {"version": target.version + 1, "starts": lower_bounds}}


def _read_store_and_pending_log(
    database: Database, as_of: str | None, collection: CollectionFilter = None
) -> tuple[DataFrame, DataFrame]:
    if as_of is not None and not _history_covers(database, as_of):
        raise LookupError(
            f"{database.root.path} keeps no history that tells its state at {as_of}"
        )
    if as_of is not None and database.layout.history:
        log = read_history(database, as_of) or _empty_change_log(database.spark)
        return _read_table(database, BASE, STORE_SCHEMA, collection), log
    return _read_table(
        database, DOCUMENTS, STORE_SCHEMA, collection
    ), _read_pending_changes(database)


def _read_versions_as_of(
    database: Database, as_of: str, collection: CollectionFilter = None
) -> DataFrame:
    store, log = _read_store_and_pending_log(database, as_of, collection)
    # All versions of a document move together, so its current placement also applies to past ones.
    placements = _read_documents_with_tombstones(database)
    return get_latest_versions(
        store, log.filter(col("ts") <= timestamp_literal(log, as_of)), placements
    )


def _read_documents_with_tombstones(database: Database) -> DataFrame:
    docs = _read_table(database, DOCUMENTS, STORE_SCHEMA)
    if not database.segments(DELETED):
        return docs
    tombstones = database.read(DELETED).withColumn("deleted", lit(True))
    return docs.withColumn("deleted", lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )


def _read_pending_changes(database: Database) -> DataFrame:
    if not _has_change_log(database):
        return _empty_change_log(database.spark)
    return _read_table(database, CHANGES, CHANGE_LOG_SCHEMA)


def _empty_change_log(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, [], CHANGE_LOG_SCHEMA).limit(0)


def _has_change_log(database: Database) -> bool:
    return bool(database.segments(CHANGES) or _find_dump_path(database, CHANGES))


def _get_history_lower_bounds(database: Database) -> list[str] | None:
    """Return the lower bounds on `as_of`, or None if point-in-time reads are unavailable."""
    if database.layout.history:
        return as_list(get_history_horizon(database))
    metadata = database.notes.get(_HISTORY)
    if metadata is None:
        return [] if _has_change_log(database) else None
    return metadata["starts"] if metadata["version"] == database.version else None


def _history_covers(database: Database, as_of: str) -> bool:
    lower_bounds = _get_history_lower_bounds(database)
    if not lower_bounds:
        return lower_bounds is not None
    as_of_col, *bound_cols = (
        lit(str(ts)).cast("timestamp_ntz") for ts in (as_of, *lower_bounds)
    )
    return (
        database.spark.range(1)
        .select(as_of_col >= array_max(array(*bound_cols)))
        .first()[0]
    )


def _read_table(
    database: Database,
    table: str,
    schema: str,
    collection: CollectionFilter = None,
    uris: Uris | None = None,
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    if database.exists():
        is_replica = table == DOCUMENTS and database.segments(SETTLED)
        df = (
            Replica(database).living()
            if is_replica
            else database.read(table, collection, uris)
        )
        missing = (field for field in fields if field.name not in df.columns)
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing}
        )
    if dump_path := _find_dump_path(database, table):
        return read_parquet(database.spark, dump_path, schema)

    # Validate the columns first: with an explicit schema, an unrelated table would read as nulls.
    path = database.root.path
    available = {
        *map(str.lower, read_parquet(database.spark, path).columns),
        "host",
        "shard",
    }
    if missing := [name for name in fields.names if name not in available]:
        raise LookupError(f"{path} holds no {table}: it lacks {', '.join(missing)}")
    return read_parquet(database.spark, path, schema)


def _find_dump_path(database: Database, table: str) -> str | None:
    dump_file = database.root / _DUMP_FILE_NAMES[table]
    return dump_file.path if dump_file.exists() else None
