"""Structured Streaming jobs that read from directories of incoming Parquet files.

Each job stops after processing all available data, or runs continuously with `every` as its
trigger interval. Rerun a job with the same target to resume it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docferry.ml.credit import APPLICATION_SCHEMA
from docferry.operators.extraction import parse_field_specs
from docferry.session import session_settings
from docferry.sources.jdbc import JdbcConnection, read_source
from docferry.sources.tables import CHANGE_LOG_SCHEMA, FEED_SCHEMA, read_documents
from docferry.streaming import feeds, matches, replica, scoring
from docferry.streaming.increments import read_stream

MAX_FILES = 10_000


def stream_json(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int = MAX_FILES,
) -> None:
    """Save incoming JSON payloads as documents with random keys."""
    feed = read_stream(spark, source, FEED_SCHEMA, max_files)
    feeds.save_json_stream(feed, target, every).awaitTermination()


def stream_monitor(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int = MAX_FILES,
    state_partitions: int = 4,
) -> DataFrame:
    """Count successful and failed payloads per source and hour."""
    feed = read_stream(spark, source, FEED_SCHEMA, max_files)
    # The state is tiny, and Spark writes one state file per shuffle partition per micro-batch.
    with session_settings(spark, {"spark.sql.shuffle.partitions": state_partitions}):
        query = feeds.monitor_load(feed, target, every)
    query.awaitTermination()
    return feeds.read_hourly_counts(spark, target)


def stream_replica(
    spark: SparkSession,
    source: str,
    store: str,
    target: str,
    every: str | None = None,
    max_files: int = MAX_FILES,
) -> None:
    """Keep a replica of a document store in sync with its change stream."""
    changes = read_stream(spark, source, CHANGE_LOG_SCHEMA, max_files)
    replica.replicate(
        changes, read_documents(spark, store), target, every
    ).awaitTermination()


def stream_changes(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int = MAX_FILES,
) -> None:
    """Apply a change stream to a database, preserving its layout and maintaining its history."""
    changes = read_stream(spark, source, CHANGE_LOG_SCHEMA, max_files)
    replica.apply_stream(changes, target, every).awaitTermination()


def stream_counts(
    spark: SparkSession,
    source: str,
    store: str,
    target: str,
    every: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Maintain a store's document count per collection from its change stream."""
    changes = read_stream(spark, source, CHANGE_LOG_SCHEMA, max_files)
    docs = read_documents(spark, store)
    replica.count_collections(changes, docs, target, every).awaitTermination()
    return replica.read_counts(spark, target)


def stream_matches(
    spark: SparkSession,
    source: str,
    target: str,
    fields: Sequence[str],
    where: str,
    collection: str | None = None,
    every: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Record each incoming write whose fields, given as `path:type`, match a SQL predicate."""
    changes = read_stream(spark, source, CHANGE_LOG_SCHEMA, max_files)
    query = matches.emit_matches(
        changes, target, parse_field_specs(fields), where, collection, every
    )
    query.awaitTermination()
    return matches.read_matches(spark, target)


def stream_scores(
    spark: SparkSession,
    source: str,
    ratings: str,
    target: str,
    every: str | None = None,
    max_files: int = MAX_FILES,
    jdbc: JdbcConnection | None = None,
) -> None:
    """Score incoming credit applications and store a result document for each."""
    applications = read_stream(spark, source, APPLICATION_SCHEMA, max_files)
    training_df = read_source(spark, ratings, jdbc)
    scoring.score_stream(applications, training_df, target, every).awaitTermination()
