"""Run a continuous document query over the change stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from docferry.functions.columns import column
from docferry.operators.extraction import Fields, query_documents
from docferry.sources.database import Database
from docferry.streaming.increments import append_deduplicated

MATCHES = "matches"


def emit_matches(
    changes: DataFrame,
    target: str,
    fields: Fields,
    condition: Column | str,
    collection: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append `seq`, `uri`, `ts` and `fields` exactly once for each write that matches `condition`.

    Later changes to a document do not retract its matches. Read the table with `read_matches`.
    """
    matching_writes = query_documents(
        changes.filter(~col("deleted")), fields, condition, collection
    )
    matches = matching_writes.select("seq", "uri", "ts", *map(column, fields))
    return append_deduplicated(matches, "seq", target, MATCHES, trigger_interval)


def read_matches(spark: SparkSession, target: str) -> DataFrame:
    """Read the matches written so far by `emit_matches`."""
    return Database(spark, target).read(MATCHES)
