"""Create DataFrames from small results computed outside Spark."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows as a JSON literal, since `createDataFrame` would start Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    literal = from_json(lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(literal))
