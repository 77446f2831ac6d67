"""Serialization of relational rows to documents."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    left,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    uuid,
)
from pyspark.sql.types import StructType

from docferry.functions.columns import column
from docferry.functions.encoding import (
    encode_as_text,
    to_flat_json,
    from_typed_json,
    to_typed_json,
)
from docferry.functions.tags import Tags, to_tag_array
from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize


def row_key(rows: DataFrame, key: str | Column | None = None) -> Column:
    """Return the key column (default: the first) as a URI string, with no prefix or suffix."""
    if isinstance(key, Column):
        return key.cast("string")
    return encode_as_text(rows.schema[key or 0])


def key_rows(rows: DataFrame, key: str | Column | None = None) -> DataFrame:
    """Add a `uri` column derived from each row's key. A null key yields a null URI."""
    return rows.withColumn("uri", row_key(rows, key))


def generate_uris(rows: DataFrame) -> DataFrame:
    """Add a random UUID as `uri`. The values are nondeterministic until the rows are written."""
    return rows.withColumn("uri", uuid())


def rows_to_json(rows: DataFrame) -> DataFrame:
    """Add `content`: a flat JSON object of all columns, with string values and null as `""`."""
    return rows.withColumn("content", to_flat_json(rows.schema))


def rows_to_typed_json(rows: DataFrame) -> DataFrame:
    """Add `content`: a JSON object of all columns that round-trips via `typed_json_to_rows`."""
    return rows.withColumn("content", to_typed_json(rows.columns))


def typed_json_to_rows(docs: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the typed JSON in `content` with `schema` and add its fields as columns."""
    return docs.select("*", from_typed_json("content", schema).alias("_row")).select(
        *map(column, docs.columns), "_row.*"
    )


def rows_to_documents(
    rows: DataFrame,
    uri: Column,
    collection: Tags = None,
    typed: bool = False,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Convert each row to a document with all columns in its body, and append `extra_columns`."""
    content = to_typed_json(rows.columns) if typed else to_flat_json(rows.schema)
    return rows.select(
        uri.alias("uri"),
        content.alias("content"),
        to_tag_array(collection).alias("collections"),
        *extra_columns,
    )


def nest_rows(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add an array column `name` to each parent with its children's `columns`, sorted by `order_by`.

    A parent's children are collected into a single value, so they must fit in one document. Orphan
    rows are dropped before aggregation, even if their keys are heavily skewed.
    """
    matched_children = salted_join(
        children, parents.select(column(key)), [key], "left_semi", order_by
    )
    sort_key, child_struct = (
        struct(*map(column, names)) for names in (order_by, columns)
    )
    child_lists = _aggregate_children(
        matched_children, column(key), sort_key, array(child_struct), flatten
    )
    nested_df = child_lists.select(col("parent").alias(key), col("value").alias(name))
    empty_array = array().cast(nested_df.schema[name].dataType)
    return parents.join(nested_df, key, "left").withColumn(
        name, coalesce(column(name), empty_array)
    )


def nest_rows_as_json(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each parent's `key`, `n_children` and `content` (typed JSON with nested children).

    The JSON matches `nest_rows` followed by `rows_to_typed_json`, but is built with `json_lists`.
    """
    matched_children = salted_join(
        children, parents.select(column(key)), [key], "left_semi", order_by
    )
    child_lists = json_lists(
        matched_children,
        column(key),
        struct(*map(column, order_by)),
        to_typed_json(columns),
    )
    parent_json_df = parents.select(
        column(key).alias("parent"), to_typed_json(parents.columns).alias("head")
    )
    json_prefix = concat(
        left("head", length("head") - 1), lit(f",{json.dumps(name)}:[")
    )
    return parent_json_df.join(child_lists, "parent", "left").select(
        col("parent").alias(key),
        coalesce("count", lit(0)).alias("n_children"),
        concat(json_prefix, coalesce("text", lit("")), lit("]}")).alias("content"),
    )


def json_lists(
    children: DataFrame,
    parent: Column,
    order: Column,
    text: Column,
    short: bool = False,
) -> DataFrame:
    """Return each `parent` with its children's comma-separated `text` in `order`, and their `count`.

    Set `short` if every parent has few enough children to sort in a single task. The children are
    then read and shuffled only once.
    """
    child_lists = _aggregate_children(
        children, parent, order, text, lambda texts: array_join(texts, ","), short
    )
    return child_lists.withColumnRenamed("value", "text")


def _aggregate_children(
    children: DataFrame,
    parent: Column,
    order: Column,
    value: Column,
    combine: Callable,
    short: bool = False,
) -> DataFrame:
    """Return each `parent` with its children's `value` merged by `combine` in `order`, and `count`.

    Unless `short` is set, this aggregates in two stages to handle skew. The children are
    range-partitioned evenly, so a large parent is sorted and combined across as many tasks as
    needed, and only its partial results are merged in a single task.
    """
    projected_df = children.select(
        parent.alias("parent"), order.alias("order"), value.alias("value")
    )

    def combine_sorted(sort_col: str) -> Column:
        return combine(
            sort_array(collect_list(struct(sort_col, "value")))["value"]
        ).alias("value")

    if short:
        # Repartition first: map-side aggregation does not shrink lists, and it would make each task
        # sort its whole file.
        by_parent = projected_df.repartition("parent").groupBy("parent")
        return by_parent.agg(combine_sorted("order"), count("*").alias("count"))
    partitioned_df = materialize(projected_df).repartitionByRange(
        "parent", "order", "value"
    )
    return (
        partitioned_df.withColumn("range", spark_partition_id())
        .groupBy("parent", "range")
        .agg(combine_sorted("order"), count("*").alias("count"))
        .groupBy("parent")
        .agg(combine_sorted("range"), F.sum("count").alias("count"))
    )
