"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from docferry.functions.columns import column


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a column's expression into every predicate that references it, but not across a
    generator. Exploding a single-element array adds that barrier without changing any rows.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(column(name))))
