"""Helpers for choosing a query plan from Spark's input size estimates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

MIN_REPARTITION_BYTES = 1 << 20
MIN_REPARTITION_GAIN = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def count_tables(tables: Sequence[DataFrame | None]) -> list[int]:
    """Count the rows of several tables in a single job, returning 0 for None entries."""
    tagged_dfs = [df.select(lit(n).alias("n")) for n, df in enumerate(tables) if df]
    counts = (
        dict(reduce(DataFrame.union, tagged_dfs).groupBy("n").count().collect())
        if tagged_dfs
        else {}
    )
    return [counts.get(n, 0) for n in range(len(tables))]


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    A Parquet row group is read by a single task, so such an input would be encoded or parsed on one
    core. An input that is tiny or already has enough parallelism is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if (
        size < MIN_REPARTITION_BYTES
        or size * MIN_REPARTITION_GAIN > cores * _max_partition_bytes(df)
    ):
        return df
    has_few_files = len(df.inputFiles()) * MIN_REPARTITION_GAIN <= cores
    return df.repartition(cores) if has_few_files else df


def shuffle_partitions(df: DataFrame) -> int:
    return _get_sql_conf(df).numShufflePartitions()


def _max_partition_bytes(df: DataFrame) -> int:
    return _get_sql_conf(df).filesMaxPartitionBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
