"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.sources.tables import DOCUMENT_SCHEMA

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path: Path | str, rows: Iterable[tuple], schema: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2025."""
    return datetime(2025, 1, day_of_month)


def documents(
    spark: SparkSession, bodies: Mapping[str, object], tag: str = "all"
) -> DataFrame:
    """Create one document per URI. String bodies are used as is; others are serialized to JSON."""
    rows = [
        (uri, b if isinstance(b, str) else json.dumps(b), [tag])
        for uri, b in bodies.items()
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "nan" if math.isnan(value) else float(f"{value:.12g}")
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    expected_columns, expected_rows = sql(data_dir, statement)
    assert result_df.columns == expected_columns
    actual = to_multiset(result_df.collect())
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"only here: {[*actual - expected][:3]}, only SQL: {[*expected - actual][:3]}"


def is_strict_json(text: str | None) -> bool:
    """Check RFC 8259 validity using Python's JSON parser as an independent reference."""

    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the rows output by file scans in all its jobs, after data skipping."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(n) for n in range(scala_seq.size())]

    first_execution_id = get_latest_execution_id() + 1
    total = 0
    action()
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        metric_values = status_store.executionMetrics(execution_id).mkString(
            "|", "|", "|"
        )
        scans = (
            n
            for n in to_list(status_store.planGraph(execution_id).allNodes())
            if "Scan" in n.name()
        )
        metrics = (metric for scan in scans for metric in to_list(scan.metrics()))
        for accumulator_id in {
            m.accumulatorId() for m in metrics if m.name() == "number of output rows"
        }:
            if match := re.search(rf"\|{accumulator_id} -> ([\d,]+)\|", metric_values):
                total += int(match[1].replace(",", ""))
    return total
