"""Disk-backed state store configuration for streaming state that grows without expiry."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from docferry.session import session_settings

_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
}


def disk_backed_state(
    spark: SparkSession, resident: bool = False
) -> AbstractContextManager:
    """Use the RocksDB state store, with bounded memory, for queries started in this context.

    Unless `resident` is true, the store is unloaded after each micro-batch, which suits queries
    with an `availableNow` trigger.
    """
    return session_settings(
        spark, {**_ROCKSDB_CONF, f"{_STORE}.unloadOnCommit": not resident}
    )
