"""Maintain a database replica, or just its per-collection counts, from a change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from docferry.operators.collections import explode_collections
from docferry.operators.versions import CHANGE_ORDER, compute_collection_deltas
from docferry.sources.database import SETTLED, Database
from docferry.sources.load import Load
from docferry.sources.replica import Replica
from docferry.streaming.increments import start_micro_batch_query

COUNTS = "counts"


def replicate(
    changes: DataFrame,
    store: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Bootstrap a replica from `store` and apply each micro-batch of changes to it.

    `read_documents` returns the replica as of the last committed micro-batch.
    """
    database = Database(store.sparkSession, target)
    if not database.version:
        Replica(database).start(store.select("uri", "content", "collections"))
        database.commit()
    return start_micro_batch_query(
        changes, target, lambda db, df: Replica(db).add(df), trigger_interval
    )


def apply_stream(
    changes: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to an existing database as a separate load.

    This costs more than `replicate`, because each micro-batch looks up the documents it changes,
    but it preserves the database's layout, extracted fields, placement, history and load ledger.
    """

    def apply_batch(database: Database, batch_df: DataFrame) -> None:
        load = Load(database, "stream")
        load.apply(batch_df)
        load.finish()

    return start_micro_batch_query(changes, target, apply_batch, trigger_interval)


def count_collections(
    changes: DataFrame,
    store: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update per-collection document counts after each micro-batch; read them with `read_counts`.

    Document content is not stored. Counts are updated incrementally by diffing the old and new
    collections of each changed URI. A small micro-batch reads only the pages containing its URIs.
    """
    database = Database(store.sparkSession, target)
    if not database.version:
        Replica(database, looked_up=True).start(store.select("uri", "collections"))
        memberships = explode_collections(
            database.read(SETTLED), lit(1).alias("n_docs")
        )
        database.replace(COUNTS, database.stage(_sum_counts(memberships)))
        database.commit()
    return start_micro_batch_query(
        changes.drop("content"), target, _update_counts, trigger_interval
    )


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read `n_docs` for each non-empty collection as of the last committed micro-batch."""
    return Database(spark, target).read(COUNTS)


def _update_counts(database: Database, changes: DataFrame) -> None:
    snapshot = Database(database.spark, database.root.path, database.version)
    committed = Replica(snapshot, looked_up=True)
    incoming = Replica(database, looked_up=True).add(changes)

    tags = when(~col("deleted"), col("collections")).alias("tags")
    version = struct(struct(*CHANGE_ORDER).alias("order"), tags)
    old, new = col("old"), col("new")
    updates = (
        incoming.select("uri", version.alias("new"))
        .join(committed.of(incoming).select("uri", version.alias("old")), "uri", "left")
        .filter(old.isNull() | (new["order"] > old["order"]))
    )
    deltas = compute_collection_deltas(updates, old["tags"], new["tags"])
    database.replace(
        COUNTS, database.stage(_sum_counts(database.read(COUNTS).unionByName(deltas)))
    )


def _sum_counts(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("collection")
        .agg(F.sum("n_docs").alias("n_docs"))
        .filter("n_docs > 0")
    )
