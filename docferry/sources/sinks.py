"""Sinks that save rows, JSON strings and (URI, content) pairs as documents.

Every sink accepts the `Sink` options as keyword arguments, commits once, and returns `LoadCounts`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, uuid, when

from docferry.functions.columns import as_list, column
from docferry.functions.encoding import from_typed_json, to_typed_json
from docferry.functions.tags import Tags, to_tag_array
from docferry.operators.batches import PLACEMENT_COLUMNS
from docferry.operators.collections import Names
from docferry.operators.encoding import row_key, rows_to_documents
from docferry.operators.loading import (
    DOCUMENT_COLUMNS,
    body_reject_reason,
    key_reject_reason,
    deduplicate_by_uri,
    pair_reject_reason,
    build_reject_records,
)
from docferry.sources.database import REJECTS, Database
from docferry.sources.layout import Layout
from docferry.sources.load import Load

log = logging.getLogger(__name__)

MODES = ("errorifexists", "append", "upsert", "overwrite")


class LoadCounts(NamedTuple):
    written: int
    rejected: int


class RejectedRowsError(ValueError):
    """Raised when some rows cannot be saved as documents and quarantine is disabled."""


@dataclass(frozen=True)
class Sink:
    """Write options for a load into the database at `path`."""

    path: str

    mode: str = "errorifexists"
    """How to handle existing documents: `append` keeps them all without checking their URIs,
    `upsert` replaces those whose URI is in the load, and `overwrite` removes them all."""

    replacing: Names = None
    """Collections whose existing documents are deleted even if `mode` would keep them."""

    quarantine: bool = False
    """Write invalid rows to the rejects table instead of failing the load."""

    load: str | None = None
    """The load's name in the ledger. Rerunning a keyed load replaces only its own rejects."""

    format: str = "parquet"

    layout: Layout = Layout()
    """The storage layout for this and all subsequent writes."""

    by_collection: bool = False
    """Shorthand for a layout in which reading one collection skips the others."""

    keep: Sequence[str] = ()
    """Input columns to store alongside the documents, so that filters on them can skip files."""

    partition_by: Sequence[str] = ()
    """Additional input columns to store and use as directory partitions."""

    @property
    def extra_columns(self) -> list[str]:
        return [*self.keep, *self.partition_by]

    def open(self, spark: SparkSession) -> Database:
        if self.mode not in MODES:
            raise ValueError(
                f"The mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        database = Database(spark, self.path)
        if self.mode == "errorifexists" and database.version:
            raise FileExistsError(f"{self.path} already holds a database")
        database.extend_layout(self.layout)
        database.extend_layout(
            Layout(self.by_collection, partition_by=self.partition_by)
        )
        if self.mode == "overwrite":
            database.replace(REJECTS)
        return database

    def write(self, docs: DataFrame, rejects: DataFrame | None = None) -> LoadCounts:
        """Write documents with unique URIs, along with any rejects from `build_reject_records`.

        A document keeps its own `host` and `shard` if it has them. Otherwise it inherits those of
        the document it replaces, or is assigned to one of the database's shards.
        """
        load = Load(self.open(docs.sparkSession), self.load, self.format)
        placement_columns = (name for name in PLACEMENT_COLUMNS if name in docs.columns)
        column_names = dict.fromkeys(
            [*DOCUMENT_COLUMNS, *placement_columns, *self.extra_columns]
        )
        stage = load.upsert if self.mode == "upsert" else load.add
        stage(docs.select(*map(column, column_names)))
        if rejects is not None:
            load.reject(rejects)
        return self.publish(load)

    def publish(self, load: Load) -> LoadCounts:
        """Commit a staged load. Counts come from the written files, not from the query plan."""
        if self.mode == "overwrite":
            load.withdraw()
        elif self.replacing:
            load.withdraw(self.replacing)
        entry = load.finish()
        counts = LoadCounts(entry.n_inserted + entry.n_replaced, entry.n_rejected)
        if counts.rejected and not self.quarantine:
            example = load.database.scan(*load.rejected).first()
            raise RejectedRowsError(
                f"{counts.rejected} rows were rejected, such as ({example.reason}) {example.record}"
            )
        load.database.commit()
        log.info("%s: wrote %d documents and rejected %d rows", self.path, *counts)
        return counts


def save_rows(
    rows: DataFrame,
    path: str,
    collection: Tags = None,
    key: str | Column | None = None,
    order_by: Names = None,
    typed: bool = False,
    unique: bool = False,
    **options,
) -> LoadCounts:
    """Save one document per key (by default the first column), with all columns in its body.

    The body is flat text unless `typed` is set. Rows are deduplicated by key, keeping the highest
    `order_by` and breaking ties by the greatest body. Pass `unique` for a primary key to skip that
    shuffle. Rows without a key are rejected.
    """
    sink = Sink(path, **options)
    uri = row_key(rows, key)
    reason = key_reject_reason(rows, key)
    order_columns, passthrough = _passthrough_columns(order_by, sink)
    docs = rows_to_documents(
        rows.filter(reason.isNull()), uri, collection, typed, passthrough
    )
    return sink.write(
        docs if unique else deduplicate_by_uri(docs, order_columns),
        build_reject_records(rows, reason),
    )


def save_keyed_documents(
    rows: DataFrame,
    uri: str,
    content: str,
    path: str,
    collection: Tags = None,
    order_by: Names = None,
    **options,
) -> LoadCounts:
    """Save (URI, content) pairs as documents keyed by URI, leaving the bodies unchanged.

    Rows with a missing key or an invalid JSON body are rejected.
    """
    sink = Sink(path, **options)
    reason = pair_reject_reason(rows, uri, content)
    order_columns, passthrough = _passthrough_columns(order_by, sink)
    docs = rows.filter(reason.isNull()).select(
        column(uri).alias("uri"),
        column(content).alias("content"),
        to_tag_array(collection).alias("collections"),
        *passthrough,
    )
    return sink.write(
        deduplicate_by_uri(docs, order_columns), build_reject_records(rows, reason)
    )


def save_json(
    rows: DataFrame, content: str, path: str, collection: Tags = None, **options
) -> LoadCounts:
    """Save each JSON string in a column, byte for byte, as a document keyed by a random UUID.

    Identical strings are not deduplicated. Invalid JSON is rejected.
    """
    sink = Sink(path, **options)
    load = Load(sink.open(rows.sparkSession), sink.load, sink.format)
    load.add_checked(validate_json_rows(rows, content, collection, sink.extra_columns))
    return sink.publish(load)


def validate_json_rows(
    rows: DataFrame, content: str, collection: Tags, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the documents and rejects for `save_json` in one DataFrame for `Load.add_checked`."""
    reason = col("_reason")
    is_valid = reason.isNull()
    return rows.withColumn("_reason", body_reject_reason(content)).select(
        when(is_valid, uuid()).alias("uri"),
        when(is_valid, column(content)).alias("content"),
        to_tag_array(collection).alias("collections"),
        *map(column, extra_columns),
        reason.alias("reason"),
        when(~is_valid, to_typed_json(rows.columns)).alias("record"),
    )


def read_rejects(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a database's rejected rows using the source schema, each with its `reason`."""
    rejects = Database(spark, path).read(REJECTS)
    return rejects.select(
        from_typed_json("record", schema).alias("row"), "reason"
    ).select("row.*", "reason")


def _passthrough_columns(order_by: Names, sink: Sink) -> tuple[list[str], list[Column]]:
    """Return aliases for the ordering columns, and all the input columns to pass through."""
    order_columns = {
        f"_order_{i}": column(name) for i, name in enumerate(as_list(order_by))
    }
    aliased_columns = [value.alias(name) for name, value in order_columns.items()]
    return list(order_columns), [*aliased_columns, *map(column, sink.extra_columns)]
