"""Commit each micro-batch of a stream to a database exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docferry.plans.scratch import scratch_scope
from docferry.sources.database import DOCUMENTS, STRICT_READ, Database
from docferry.sources.load import Load
from docferry.streaming.state import disk_backed_state

MAX_SEGMENTS = 128

BatchHandler = Callable[[Database, DataFrame], None]
"""Callback that applies one micro-batch to a database without committing."""


def read_stream(
    spark: SparkSession, directory: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most `max_files` per micro-batch."""
    rate_limit_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return spark.readStream.load(
        directory, "parquet", schema, **rate_limit_options, **STRICT_READ
    )


def start_micro_batch_query(
    stream: DataFrame,
    target: str,
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies `batch_handler` to each micro-batch and commits the result.

    The query runs every `trigger_interval`, such as `1 minute`. Without one, it processes the
    available data and stops. The checkpoint is stored inside the database so the two stay together.
    Spark may replay the last micro-batch after a restart, so the batch ID is committed with the
    data to make writes idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        database = Database(batch_df.sparkSession, target)
        if batch_id <= database.notes.get("increment", -1):
            # Consume the replayed batch anyway, or a stateful query will not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            batch_handler(database, batch_df)
        database.commit({"increment": batch_id})

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target.rstrip('/')}/stream")
        .trigger(**trigger)
        .start()
    )


def append_deduplicated(
    stream: DataFrame,
    key: str,
    target: str,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that deduplicates by `key` and appends the first row for each key to a table.

    Seen keys are kept in a disk-backed state store with no expiry, so duplicates are detected
    however late they arrive, and each micro-batch looks up only its own keys.
    """

    def append_batch(database: Database, batch_df: DataFrame) -> None:
        if table == DOCUMENTS:
            load = Load(database, "stream")
            load.add(batch_df)
            load.finish()
        else:
            database.append(table, database.stage(batch_df))
            database.merge_small(table, MAX_SEGMENTS)

    with disk_backed_state(stream.sparkSession, resident=trigger_interval is not None):
        return start_micro_batch_query(
            stream.dropDuplicates([key]), target, append_batch, trigger_interval
        )
