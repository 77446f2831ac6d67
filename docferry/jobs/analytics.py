"""Read-only analytics jobs over a document database."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, desc, lit, size

from docferry.functions.columns import column
from docferry.functions.parsing import is_valid_json
from docferry.operators.batches import (
    BATCH_SIZE,
    PLACEMENT_COLUMNS,
    assign_batches,
    fetch_batches,
    interleave_batches,
)
from docferry.operators.collections import collection_counts
from docferry.operators.extraction import parse_field_specs, query_documents
from docferry.operators.profiling import json_path_profile
from docferry.operators.search import Search, ranked_search
from docferry.operators.validation import explode_violations, with_violations
from docferry.operators.versions import (
    count_at_snapshot,
    timestamp_literal,
    snapshot_read,
)
from docferry.plans.scratch import materialize
from docferry.sources.database import Database
from docferry.sources.json_lines import write_export
from docferry.sources.tables import collection_scan, read_documents, read_store_and_log


class ValidationCounts(NamedTuple):
    checked: int
    conforming: int
    failing: int


class Validation(NamedTuple):
    counts: ValidationCounts
    violations: DataFrame


def count_collection(
    spark: SparkSession,
    database: str,
    collection: str,
    as_of: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Count a collection's documents as of a timestamp or commit version, by default the latest.

    A timestamp outside the database's retained history is rejected.
    """
    if not database or not collection:
        raise ValueError("Counting needs both a database and a collection")
    store, log = read_store_and_log(spark, database, as_of, collection, version)
    as_of_ts = (
        lit(None).cast(log.schema["ts"].dataType)
        if as_of is None
        else timestamp_literal(log, as_of)
    )
    return count_at_snapshot(store, log, collection, as_of).select(
        lit(collection).alias("collection"), as_of_ts.alias("as_of"), "n_docs"
    )


def list_collections(
    spark: SparkSession, database: str, as_of: str | None = None
) -> DataFrame:
    """List the collections with their document counts, largest first."""
    return collection_counts(read_documents(spark, database, as_of=as_of)).orderBy(
        desc("n_docs")
    )


def query_collection(
    spark: SparkSession,
    database: str,
    fields: Sequence[str],
    where: str = "true",
    collection: str | None = None,
    as_of: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """List the documents matching a SQL predicate, optionally as of a timestamp or version.

    Each field is `path:type`, such as `address.city:string`. Its column name in the predicate and
    the result is its path with dots replaced by underscores. If the database declares all the
    fields, the predicate is pushed down to the file scan and only matching documents are parsed.
    """
    field_specs = parse_field_specs(fields)
    store, log = read_store_and_log(spark, database, as_of, collection, version)
    if Database(spark, database, version).layout.declares(field_specs):
        store = store.filter(where)
    docs = snapshot_read(log, as_of, collection, store)
    return query_documents(docs, field_specs, where).select(
        "uri", *map(column, field_specs), "content"
    )


def validate_collection(
    spark: SparkSession,
    database: str,
    rules: Mapping,
    collection: str | None = None,
    closed: bool = False,
    as_of: str | None = None,
) -> Validation:
    """Validate a collection against member rules and return the counts and all violations.

    `rules` maps each member to a JSON type or to the options of `operators.validation.Rule`. If
    `closed` is set, a top-level member without a rule is also a violation.
    """
    docs = collection_scan(spark, database, collection, as_of).select("uri", "content")
    validated = materialize(with_violations(docs, rules, closed).drop("content"))
    n_checked, n_failing = validated.agg(
        count("*"), count_if(size("violations") > 0)
    ).first()
    counts = ValidationCounts(n_checked, n_checked - n_failing, n_failing)
    return Validation(counts, explode_violations(validated))


def read_in_batches(
    spark: SparkSession,
    database: str,
    collection: str,
    batch_size: int = BATCH_SIZE,
    as_of: str | None = None,
) -> DataFrame:
    """Split a collection's keys into batches per shard, then fetch and count each batch.

    Both phases read the same DataFrame, whose file list is fixed at creation, so they see the same
    snapshot. Bodies are validated before the shuffle, so only the validity flags are shuffled.
    """
    docs = collection_scan(spark, database, collection, as_of)
    batched_keys = assign_batches(docs, PLACEMENT_COLUMNS, batch_size)
    fetched = fetch_batches(
        batched_keys, docs.select("uri", is_valid_json("content").alias("is_json"))
    )
    batch_counts = fetched.groupBy(*PLACEMENT_COLUMNS, "batch_no").agg(
        count("*").alias("n_docs"), count_if("is_json").alias("n_json")
    )
    return interleave_batches(batch_counts).select(
        *PLACEMENT_COLUMNS, "batch_no", "batch_position", "n_docs", "n_json"
    )


def profile_paths(
    spark: SparkSession,
    database: str,
    collection: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """List every JSON path in the documents, with the value types found at that path."""
    docs = collection_scan(spark, database, collection, as_of)
    return json_path_profile(docs).orderBy("json_path", "json_kind")


def search(
    spark: SparkSession,
    database: str,
    words: str,
    collection: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Search documents by words, "phrases", a OR b and -exclusions, ranked by relevance."""
    return ranked_search(
        collection_scan(spark, database, collection, as_of), Search.of(words)
    )


def export_collection(
    spark: SparkSession,
    database: str,
    collection: str,
    target: str,
    as_of: str | None = None,
) -> None:
    """Export a collection to a new directory of JSON Lines files, partitioned by host."""
    write_export(collection_scan(spark, database, collection, as_of), target)
