"""Ingest and monitor a raw JSON stream with columns `payload`, `source` and `received_at`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, when, window
from pyspark.sql.streaming import StreamingQuery

from docferry.functions.parsing import is_valid_json
from docferry.plans.latest import latest_per_key
from docferry.sources.database import Database
from docferry.sources.load import Load
from docferry.sources.sinks import validate_json_rows
from docferry.streaming.increments import start_micro_batch_query

HOURLY_COUNTS = "hours"
MAX_HOURLY_SEGMENTS = 64


def save_json_stream(
    feed: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Save each valid payload under a random URI, tagged with its source, and quarantine the rest.

    Documents and rejected rows are committed atomically, and a committed URI never changes.
    """

    def append_batch(database: Database, batch_df: DataFrame) -> None:
        load = Load(database, "stream")
        load.add_checked(validate_json_rows(batch_df, "payload", col("source")))
        load.finish()

    return start_micro_batch_query(feed, target, append_batch, trigger_interval)


def monitor_load(
    feed: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count valid and invalid payloads per source and hour; read them with `read_hourly_counts`.

    The state store holds one row per source and hour. Each micro-batch writes the rows it updated.
    """
    is_valid = col("is_good")
    hourly_counts = (
        feed.withColumn("is_good", is_valid_json("payload"))
        .groupBy("source", window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count_if(is_valid).alias("n_good"),
            count_if(~is_valid).alias("n_failed"),
            F.sum(when(is_valid, octet_length("payload")).otherwise(0)).alias(
                "n_bytes"
            ),
        )
    )

    def write_counts(database: Database, batch_df: DataFrame) -> None:
        versioned_df = batch_df.withColumn("version", lit(database.version + 1))
        database.append(HOURLY_COUNTS, database.stage(versioned_df))
        if len(database.segments(HOURLY_COUNTS)) > MAX_HOURLY_SEGMENTS:
            database.replace(
                HOURLY_COUNTS, database.stage(_get_latest_hourly_counts(database))
            )

    return start_micro_batch_query(
        hourly_counts, target, write_counts, trigger_interval, output_mode="update"
    )


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest hourly counts written by `monitor_load`."""
    return _get_latest_hourly_counts(Database(spark, target)).drop("version")


def _get_latest_hourly_counts(database: Database) -> DataFrame:
    return latest_per_key(
        database.read(HOURLY_COUNTS), ["source", "hour_start"], ["version"]
    )
