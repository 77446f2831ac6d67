"""Jobs that migrate entire databases or bring an existing one up to date."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    concat,
    count,
    from_json,
    lit,
    map_values,
    uuid,
)

from docferry.functions.columns import as_list, column
from docferry.functions.tags import to_tag_array
from docferry.jobs.merging import MergeCounts, merge_documents
from docferry.operators import versions
from docferry.operators.collections import Selection, explode_collections
from docferry.operators.differences import member_differences
from docferry.operators.encoding import row_key, rows_to_documents
from docferry.operators.loading import pair_reject_reason, build_reject_records
from docferry.operators.mapping import (
    MappingError,
    TableReader,
    map_documents,
    map_tables,
)
from docferry.operators.rewriting import transform_documents
from docferry.plans.latest import latest_per_key
from docferry.plans.literals import create_literal_df
from docferry.plans.scratch import materialize, scratch_scope
from docferry.plans.sizes import repartition_small_input
from docferry.sources.database import CHANGES, DOCUMENTS, REJECTS, Database
from docferry.sources.jdbc import JdbcConnection, read_source
from docferry.sources.layout import Layout
from docferry.sources.load import Load, LedgerEntry
from docferry.sources.mirroring import stage_sync
from docferry.sources.sinks import LoadCounts, Sink
from docferry.sources.tables import (
    IMPORT_SCHEMA,
    collection_scan,
    build_history_metadata,
    has_documents,
    read_change_log,
    read_documents,
    read_parquet,
    read_store_and_log,
    read_versions,
    table_path,
)

PAIR_ORDER = ("exported_at", "content", "collection")


@scratch_scope()
def migrate_documents(
    spark: SparkSession,
    source: str,
    target: str,
    store: str | None = None,
    tag: str = "migrated",
    name: str | None = None,
) -> MergeCounts:
    """Upsert (URI, content) pairs from other document databases, preserving their keys.

    Pairs with a missing key or invalid JSON are quarantined. The rest are deduplicated by URI,
    keeping the latest export. A new target is seeded with the documents of `store`.
    """
    incoming, rejects = read_export_pairs(spark, source, tag)
    database = Database(spark, target)
    return merge_documents(
        database, store, incoming, PAIR_ORDER, rejects, name or source
    )


def read_export_pairs(
    spark: SparkSession, source: str, tag: str
) -> tuple[DataFrame, DataFrame]:
    """Split an export into valid pairs, with their `collections`, and reject records."""
    pairs = read_parquet(spark, source, IMPORT_SCHEMA)
    reason = pair_reject_reason(pairs)
    incoming = (
        pairs.filter(reason.isNull())
        .drop("source")
        .withColumn("collections", to_tag_array([tag, col("collection")]))
    )
    return incoming, build_reject_records(pairs, reason)


def diff_migration(spark: SparkSession, source: str, store: str) -> DataFrame:
    """List the member-level changes that migrating (URI, content) pairs would make to a store.

    Pairs are filtered and deduplicated as in `migrate-documents`. JSON formatting differences are
    ignored, and nothing is modified.
    """
    pairs = read_parquet(spark, source, IMPORT_SCHEMA)
    valid_pairs = pairs.filter(pair_reject_reason(pairs).isNull()).select(
        "uri", "exported_at", "content"
    )
    latest_pairs = materialize(
        latest_per_key(valid_pairs, ["uri"], ["exported_at", "content"])
    )
    return member_differences(read_documents(spark, store), latest_pairs)


@scratch_scope()
def migrate_by_mapping(
    spark: SparkSession,
    target: str,
    mapping: Mapping,
    source: str | None = None,
    database: str | None = None,
    jdbc: JdbcConnection | None = None,
    name: str | None = None,
) -> LoadCounts:
    """Build documents from tables or a collection using a declarative mapping, and upsert them.

    Tables are read over JDBC or from the `source` directory, and a collection from `database`. A
    mapping that references an unknown table or column fails before the target is modified. Rows
    without a key and orphaned child rows are quarantined. See `operators.mapping`.
    """
    table_reader = _make_table_reader(spark, source, jdbc)
    if "collection" not in mapping:
        docs, rejects = map_tables(mapping, table_reader)
        return _upsert(docs, target, name or f"{mapping['table']} by mapping", rejects)
    if not (database := database or source):
        raise MappingError(
            "The mapping of a collection needs the database that holds it"
        )
    collection = mapping["collection"]
    docs, rejects = map_documents(
        mapping,
        _read_without_derived_columns(spark, database, collection),
        table_reader,
    )
    return _upsert(docs, target, name or f"{collection} by mapping", rejects, database)


@scratch_scope()
def sync_by_mapping(
    spark: SparkSession,
    target: str,
    mapping: Mapping,
    source: str | None = None,
    jdbc: JdbcConnection | None = None,
    name: str | None = None,
    max_deletes: int | None = None,
) -> LedgerEntry:
    """Sync a collection with the output of a table mapping, writing only the differences.

    The tables need no change-tracking column, and changes to child or lookup rows are detected
    too. A document that belongs to all the mapping's collections is deleted if its source row no
    longer exists. Nothing is committed if the number of deletes would exceed `max_deletes`.
    """
    if not any(collections := as_list(mapping.get("collections"))):
        raise MappingError(
            "The mapping needs collections, which tell the documents that it owns"
        )
    docs, rejects = map_tables(mapping, _make_table_reader(spark, source, jdbc))
    database = Database(spark, target)
    load = Load(database, name or f"{mapping['table']} by mapping")
    if database.segments(DOCUMENTS):
        sync_scope = Selection(list(filter(None, collections)))
        existing = collection_scan(spark, target, sync_scope, version=database.version)
        stage_sync(load, existing, materialize(docs), max_deletes)
    else:
        load.upsert(docs)
    load.reject(rejects)
    return load.commit()


def _make_table_reader(
    spark: SparkSession, source_dir: str | None, jdbc: JdbcConnection | None
) -> TableReader:
    @cache
    def read_table(name: str) -> DataFrame:
        if not jdbc and not source_dir:
            raise MappingError(f"The table {name} needs a source folder or JDBC")
        try:
            return read_source(
                spark, name if jdbc else table_path(source_dir, name), jdbc
            )
        except (AnalysisException, Py4JJavaError) as exc:
            raise LookupError(name) from exc

    return read_table


def _read_without_derived_columns(
    spark: SparkSession, database: str, collection: str | None
) -> DataFrame:
    """Read a collection with its stored columns, except those recomputed on every write."""
    db = Database(spark, database)
    docs = collection_scan(spark, database, collection, version=db.version)
    return docs.drop(*db.layout.members)


def _upsert(
    docs: DataFrame,
    target: str,
    name: str,
    rejects: DataFrame | None,
    layout_source: str | None = None,
) -> LoadCounts:
    """Upsert documents with all columns. A new target inherits the layout of `layout_source`."""
    target_db = Database(docs.sparkSession, target)
    if layout_source:
        target_db.take_after(Database(docs.sparkSession, layout_source))
    load = Load(target_db, name)
    load.upsert(docs)
    if rejects is not None:
        load.reject(rejects)
    entry = load.commit()
    return LoadCounts(entry.n_inserted + entry.n_replaced, entry.n_rejected)


@scratch_scope()
def migrate_schema(
    spark: SparkSession,
    tables: Sequence[str],
    target: str,
    source: str | None = None,
    keyless: Sequence[str] = (),
    jdbc: JdbcConnection | None = None,
) -> DataFrame:
    """Migrate each relational table to a collection of flat documents and return per-table counts.

    Tables are read over JDBC or from the `source` directory. A row's URI is `/TABLE/KEY.json`,
    where the key is its first column, or a UUID for `keyless` tables. A rerun overwrites the
    collections.
    """
    if not tables or (source is None) == (jdbc is None):
        raise ValueError("A migration needs tables, and either a source folder or JDBC")
    paths = {name: name if jdbc else table_path(source, name) for name in tables}
    source_tables = {
        name: read_source(spark, path, jdbc) for name, path in paths.items()
    }
    if keyed_tables := {
        name: df for name, df in source_tables.items() if name not in keyless
    }:
        _require_unique_keys(keyed_tables)

    def to_documents(name: str, df: DataFrame) -> DataFrame:
        key = row_key(df) if name in keyed_tables else uuid()
        uri = concat(lit(f"/{name}/"), key, lit(".json"))
        return rows_to_documents(repartition_small_input(df), uri, name)

    docs = reduce(
        DataFrame.union, (to_documents(*table) for table in source_tables.items())
    )
    Sink(target, mode="append", replacing=tables, by_collection=True).write(docs)
    return _count_members(read_documents(spark, target), list(source_tables))


def _require_unique_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise on null or duplicate keys, so the bodies need no deduplication shuffle."""
    keys = (df.select(lit(name), row_key(df)) for name, df in tables.items())
    counts = (
        reduce(DataFrame.union, keys)
        .toDF("table", "key")
        .groupBy("table", "key")
        .count()
    )
    if violation := counts.filter("count > 1 OR key IS NULL").first():
        table, key, n_rows = violation
        raise ValueError(
            f"The first column of {table} is no key: {n_rows} rows have {key!r}. "
            "List the table as keyless."
        )


def _count_members(docs: DataFrame, tables: list[str]) -> DataFrame:
    """Count the documents, members and empty members for each table."""
    values = map_values(from_json("content", "map<string,string>")).alias("values")
    table_docs = explode_collections(docs, "content").filter(
        col("collection").isin(tables)
    )
    table_names_df = create_literal_df(
        docs.sparkSession, zip(tables), "collection string"
    )
    n_members = array_size("values")
    n_empty = n_members - array_size(array_remove("values", ""))
    return (
        table_docs.select("collection", values)
        .unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("collection")
        .agg(
            count("values").alias("n_docs"),
            F.sum(n_members).alias("n_members"),
            F.sum(n_empty).alias("n_empty"),
        )
        .fillna(0)
    )


@scratch_scope()
def transform_collection(
    spark: SparkSession,
    database: str,
    target: str,
    collection: str | None = None,
    drop: Sequence[str] = (),
    rename: Sequence[str] = (),
    assign: Sequence[str] = (),
) -> LoadCounts:
    """Drop, rename and assign top-level members of a collection, and upsert it into `target`.

    Renames are written as `old=new` and assignments as `name=JSON`. Keys, tags, placement and
    stored columns are preserved, as are bodies that are not JSON objects. The target may be the
    source database.
    """
    docs = _read_without_derived_columns(spark, database, collection)
    transformed = edit_members(docs, drop, rename, assign)
    name = f"transform of {collection or 'all documents'}"
    return _upsert(
        transformed.select(*map(column, docs.columns)), target, name, None, database
    )


def edit_members(
    docs: DataFrame, drop: Sequence[str], rename: Sequence[str], assign: Sequence[str]
) -> DataFrame:
    """Parse `old=new` renames and `name=JSON` assignments, then apply `transform_documents`."""
    assignments = {
        name: json.loads(text) for name, text in _parse_key_value_pairs(assign).items()
    }
    return transform_documents(docs, drop, _parse_key_value_pairs(rename), assignments)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    if malformed := [pair for pair in pairs if "=" not in pair]:
        raise ValueError(f"{malformed[0]!r} is not of the form name=value")
    return dict(pair.split("=", 1) for pair in pairs)


@scratch_scope()
def apply_changes(
    spark: SparkSession, database: str, target: str, by_collection: bool = False
) -> None:
    """Merge a database's entire change log into its documents and write the result to `target`.

    The result can be read as of its last change or later; earlier timestamps are rejected.
    """
    source_db = Database(spark, database)
    target_db = Database(spark, target)
    target_db.take_after(source_db)
    target_db.extend_layout(Layout(by_collection))
    store, log = read_store_and_log(spark, database)
    load = Load(target_db, f"changes of {database}")
    load.start(
        versions.get_latest_versions(read_versions(spark, database), log),
        shards_from=store,
    )
    target_db.replace(CHANGES)
    _copy_rejects(source_db, target_db)
    last_change_ts = log.agg(F.max("ts").cast("string")).first()[0]
    load.commit(build_history_metadata(source_db, target_db, last_change_ts))


def compact_changes(
    spark: SparkSession, database: str, target: str, horizon: str
) -> None:
    """Write a database or standalone log, dropping changes not visible at or after `horizon`."""
    source_db = Database(spark, database)
    target_db = Database(spark, target)
    if target_db.layout.history:
        raise ValueError(f"{target} keeps a history, which compact-history shrinks")
    if has_documents(source_db):
        store, log = read_store_and_log(spark, database)
    else:
        store = None
        log = read_change_log(spark, database)
    target_db.replace(
        CHANGES, target_db.stage(versions.compact_change_log(log, horizon))
    )
    if store is not None and source_db.root.uri() != target_db.root.uri():
        target_db.take_after(source_db)
        load = Load(target_db, database)
        load.start(read_versions(spark, database))
        load.finish()
        _copy_rejects(source_db, target_db)
    target_db.commit(build_history_metadata(source_db, target_db, str(horizon)))


def _copy_rejects(source: Database, target: Database) -> None:
    source_uri = source.root.uri()
    if source.segments(REJECTS) and source_uri != target.root.uri():
        rejects = source.read(REJECTS).withColumn("load_no", lit(None).cast("int"))
        other_segments = (
            segment
            for segment in target.segments(REJECTS)
            if segment.load != source_uri
        )
        target.replace(
            REJECTS, *other_segments, replace(target.stage(rejects), load=source_uri)
        )
