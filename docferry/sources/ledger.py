"""A persistent audit log of a database's loads.

Each ledger entry is part of the commit that publishes the load's documents and rejected rows, so a
load and its entry are always committed atomically.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from docferry.plans.literals import create_literal_df
from docferry.sources.database import DOCUMENTS, REJECTS, STRICT_READ, Database

LEDGER_SCHEMA = (
    "load_no int, load_name string, version int, committed_at string, n_inserted bigint, "
    "n_replaced bigint, n_deleted bigint, n_rejected bigint, n_docs bigint"
)
QUARANTINE_SCHEMA = "load_no int, load_name string, reason string, record string"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per load, with its row counts and the database `version` it produced."""
    database = Database(spark, path)
    if not database.version:
        raise LookupError(f"{path} is no database")
    commits_dir = (database.root / "commits").path
    schema = f"load struct<{LEDGER_SCHEMA}>"
    reader = spark.read.options(**STRICT_READ)
    commits = reader.json(commits_dir, schema, multiLine=True, mode="FAILFAST")
    # Deduplicate, because commits that are not loads repeat the previous entry.
    entries = (
        commits.select("load.*").filter(col("version") <= database.version).distinct()
    )
    return entries.withColumn("committed_at", col("committed_at").cast("timestamp_ntz"))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return all rejected rows with their `load_no`, `load_name`, `reason` and JSON `record`."""
    database = Database(spark, path)
    if database.version and not database.segments(REJECTS):
        return create_literal_df(spark, [], QUARANTINE_SCHEMA).limit(0)
    return database.read(REJECTS).select("load_no", "load_name", "reason", "record")


def get_load_versions(
    spark: SparkSession, path: str, load_names: Sequence[str]
) -> dict[str, int]:
    """Map each load name to the version from its latest run, omitting loads that never ran."""
    entries = read_ledger(spark, path).filter(col("load_name").isin(list(load_names)))
    return dict(entries.groupBy("load_name").max("version").collect())


def get_load_version(spark: SparkSession, path: str, load_name: str) -> int:
    """Return the version from a load's latest run, or raise `LookupError` if it never ran."""
    if not (version := get_load_versions(spark, path, [load_name]).get(load_name)):
        raise LookupError(f"{path} has no load {load_name}")
    return version


def audit_loads(spark: SparkSession, path: str, load_names: Sequence[str]) -> DataFrame:
    """Return the ledger entries for the named loads, with two counts recomputed from the tables.

    `n_rejected` is the number of the load's rows currently in quarantine. `n_docs` is the total
    number of documents in the snapshot immediately after the load.
    """
    versions = get_load_versions(spark, path, load_names)
    database = Database(spark, path)
    if unknown := [name for name in load_names if name not in versions]:
        raise LookupError(f"{path} has no load {', '.join(unknown)}")
    snapshots = (
        Database(spark, path, version)
        .read(DOCUMENTS)
        .select(lit(version).alias("version"))
        for version in versions.values()
    )
    metric_sources = {"n_docs": reduce(DataFrame.union, snapshots)}
    if database.segments(REJECTS):
        metric_sources["n_rejected"] = database.read(REJECTS).select("load_no")
    entries = read_ledger(spark, path).filter(
        col("version").isin(list(versions.values()))
    )
    audit_df = entries
    for metric, df in metric_sources.items():
        counts = df.groupBy(*df.columns).agg(count("*").alias(metric))
        audit_df = (
            audit_df.drop(metric).join(counts, df.columns, "left").fillna(0, [metric])
        )
    return audit_df.select(*entries.columns)
