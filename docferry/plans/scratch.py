"""Materialize intermediate tables in a scratch directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from docferry.filesystem import Location

SCRATCH_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONF} to a folder that every executor can reach"
        )
    temp_dir = Location(spark, "file:" + tempfile.mkdtemp(prefix="docferry-"))
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/docferry/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the scratch directory and return a DataFrame that reads them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives Spark accurate size statistics, so downstream joins broadcast it
    exactly when it is small. It is deleted when the application or enclosing `scratch_scope` ends.
    """
    location = _write_scratch(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


def materialize_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it created."""
    outer_paths = _scoped_scratch_paths.get()
    with scratch_scope():
        rows = build()
        token = _scoped_scratch_paths.set(outer_paths)
        try:
            return materialize(rows)
        finally:
            _scoped_scratch_paths.reset(token)


def materialize_split(rows: DataFrame, condition: Column) -> list[DataFrame | None]:
    """Materialize the matching and non-matching rows as two DataFrames in a single write.

    An empty split is returned as None, so a loop can check for termination without another job.
    """
    location = _write_scratch(
        rows.withColumn("_side", condition.eqNullSafe(True)), "_side"
    )
    partitions = (location / "_side=true", location / "_side=false")
    reader = rows.sparkSession.read.schema(rows.schema)
    return [
        reader.parquet(partition.path) if partition.exists() else None
        for partition in partitions
    ]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside a `with` block or decorated function when it exits."""
    scoped_paths: list[Location] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for location in scoped_paths:
            location.remove()


def _write_scratch(rows: DataFrame, *partition_by: str) -> Location:
    location = Location(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "scratch")
    )
    rows.write.partitionBy(*partition_by).parquet(location.path)
    if (scoped_paths := _scoped_scratch_paths.get()) is None:
        location.remove_at_exit()
    else:
        scoped_paths.append(location)
    return location
