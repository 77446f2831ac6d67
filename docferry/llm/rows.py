"""Identify rows by file path and row index, so results can be shuffled without the text."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from docferry.functions.columns import column
from docferry.plans.filters import excluding, bloom_prefilter
from docferry.plans.scratch import materialize

LOCATOR = "locator"
DOC = "doc"


def ensure_materialized(docs: DataFrame) -> DataFrame:
    """Return `docs` as a direct scan of one Parquet path, materializing it first if necessary."""
    return docs if get_parquet_path(docs) else materialize(docs)


def get_parquet_path(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a direct, full scan of one Parquet path, else None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    paths = plan.relation().location().rootPaths()
    options = plan.relation().options()
    file_selection_options = (
        "pathGlobFilter",
        "recursiveFileLookup",
        "modifiedBefore",
        "modifiedAfter",
    )
    if paths.size() != 1 or any(map(options.contains, file_selection_options)):
        return None
    return paths.head().toString()


def pack_with_locator(parquet_df: DataFrame) -> DataFrame:
    """Pack a Parquet scan into two structs: a locator (file path and row index) and the row.

    The locator is unique and stable across reads, even with duplicate rows or ids. Packing the row
    avoids name collisions with intermediate columns, and Spark still prunes unused fields.
    """
    metadata = parquet_df.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return parquet_df.select(
        locator.alias(LOCATOR), struct(*map(column, parquet_df.columns)).alias(DOC)
    )


def field(name: str) -> Column:
    """Return the named field of the packed row."""
    return col(DOC)[name]


def text_or_empty(value: Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(value.cast("string"), lit(""))


def row_sort_key(doc_id: Column, tiebreak: Column) -> Column:
    """Build a struct that sorts rows by id (nulls last), then `tiebreak`, then locator."""
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        tiebreak.alias("tiebreak"),
        LOCATOR,
    )


def content_hash(rows: DataFrame) -> Column:
    """Hash the packed row, skipping columns that contain maps because maps are unordered."""
    doc_schema = rows.schema[DOC].dataType
    hashable_columns = [
        f.name for f in doc_schema if "map<" not in f.dataType.simpleString()
    ]
    return xxhash64(lit(0), *map(field, hashable_columns))


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the row and append `result_columns`, which replace any columns of the same name."""
    doc_columns = [
        name
        for name in rows.schema[DOC].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(field(name).alias(name) for name in doc_columns), *result_columns
    )


def fetch_by_locator(rows: DataFrame, locators: DataFrame) -> DataFrame:
    """Join `rows` to `locators`, using a Bloom filter to avoid shuffling most unmatched rows."""
    return bloom_prefilter(rows, locators, [LOCATOR]).join(locators, LOCATOR)


def drop_by_locator(rows: DataFrame, locators: DataFrame) -> DataFrame:
    """Drop the rows at the given locators and unpack the rest, most of which are not shuffled."""
    return unpack_rows(
        excluding(rows, materialize(locators.select(LOCATOR)), [LOCATOR])
    )


def count_at_most(
    sorted_values: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the elements of the ascending `sorted_values` that are <= `value` by binary search."""
    array_type = ArrayType(StructType.fromDDL(f"element {element_type}")[0].dataType)
    sorted_array = from_json(
        lit(json.dumps(list(sorted_values))), array_type, {"mode": "FAILFAST"}
    )
    steps = [
        lit(1 << power) for power in range(len(sorted_values).bit_length(), -1, -1)
    ]
    return aggregate(
        array(*steps),
        lit(0),
        lambda n, step: when(
            get(sorted_array, n + step - 1) <= value, n + step
        ).otherwise(n),
    )
