"""Validate documents before a load, upsert them by key, and audit the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from docferry.functions.columns import ColumnOrName, column, digest
from docferry.functions.encoding import flat_text, to_typed_json
from docferry.functions.parsing import is_valid_json
from docferry.operators.batches import PLACEMENT_COLUMNS
from docferry.operators.encoding import row_key
from docferry.operators.extraction import Member, documents_to_rows
from docferry.plans.filters import excluding, bloom_prefilter
from docferry.plans.joins import prepare_join_keys, salted_join
from docferry.plans.latest import latest_per_key
from docferry.plans.once import with_column_no_inline
from docferry.plans.scratch import materialize

DOCUMENT_COLUMNS = ["uri", "content", "collections"]

NO_KEY = "no_key"
BAD_BODY = "bad_body"


def body_reject_reason(content: ColumnOrName) -> Column:
    """Return `bad_body` if the content is not valid JSON, otherwise null."""
    return when(~is_valid_json(content), BAD_BODY)


def key_reject_reason(df: DataFrame, key: str | Column | None = None) -> Column:
    """Return `no_key` if the row's URI would be null or empty, otherwise null.

    Filters on this expression are pushed down to the scan, so files without such rows are skipped.
    """
    key_field = None if isinstance(key, Column) else df.schema[key or 0]
    if key_field and isinstance(key_field.dataType, NumericType):
        return when(column(key_field.name).isNull(), NO_KEY)
    uri = row_key(df, key)
    return when(uri.isNull() | uri.eqNullSafe(""), NO_KEY)


def pair_reject_reason(
    pairs: DataFrame, uri_col: str = "uri", content_col: str = "content"
) -> Column:
    """Return the first reject reason for a (URI, content) pair, or null if it is valid."""
    return coalesce(key_reject_reason(pairs, uri_col), body_reject_reason(content_col))


def build_reject_records(df: DataFrame, reason: Column) -> DataFrame:
    """Return the rejected rows as `reason` and `record`, the full row serialized as typed JSON.

    The fixed schema lets a single table hold the rejects from any source.
    """
    return df.filter(reason.isNotNull()).select(
        reason.alias("reason"), to_typed_json(df.columns).alias("record")
    )


def load_report(docs: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Validate a load before writing it, returning counts grouped by `by` and the rejected rows.

    Rejected rows are unchanged apart from the added `reason`. `n_uris` is the number of distinct
    URIs among the accepted rows. Both results are computed in a single pass over the bodies.
    """
    reason = col("reason")
    validated = materialize(
        with_column_no_inline(docs, "reason", pair_reject_reason(docs)).withColumn(
            "content", when(reason.isNotNull(), col("content"))
        )
    )
    report = validated.groupBy(column(by)).agg(
        count("*").alias("n_rows"),
        count_if(reason == NO_KEY).alias("n_no_key"),
        count_if(reason == BAD_BODY).alias("n_bad_body"),
        count_if(reason.isNull()).alias("n_accepted"),
        count_distinct(when(reason.isNull(), col("uri"))).alias("n_uris"),
    )
    return report, validated.filter(reason.isNotNull())


def key_collision_audit(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return the keys for which a keyed load would drop rows. Missing keys are reported as `''`.

    `problem` is `null_key`, `repeated` (exact duplicate rows) or `conflicting`.
    """
    uri, n_rows = col("uri"), col("n_rows")
    key_counts = (
        df.select(
            coalesce(row_key(df, key), lit("")).alias("uri"),
            digest(to_typed_json(df.columns)).alias("variant"),
        )
        .groupBy("uri")
        .agg(count("*").alias("n_rows"), count_distinct("variant").alias("n_variants"))
    )
    problem = (
        when(uri == "", "null_key")
        .when(col("n_variants") == 1, "repeated")
        .otherwise("conflicting")
    )
    n_lost = when(uri == "", n_rows).otherwise(n_rows - 1)
    return key_counts.withColumns({"problem": problem, "n_lost": n_lost}).filter(
        "n_lost > 0"
    )


def deduplicate_by_uri(docs: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Keep one document per URI: the greatest by `order_by`, then `content`, then `collections`."""
    return latest_per_key(docs, ["uri"], [*order_by, "content", "collections"])


def exclude_uris(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose URI is in `excluded`. `docs` is not shuffled if `excluded` is small."""
    return docs.join(prepare_join_keys(excluded, ["uri"]), "uri", "left_anti")


def inherit_placement(docs: DataFrame, existing: DataFrame) -> DataFrame:
    """Fill in a missing `host` and `shard` from the existing document with the same URI.

    Only those columns and the join key are read from `existing`.
    """
    placement_cols = [name for name in PLACEMENT_COLUMNS if name in existing.columns]
    if not placement_cols:
        return docs
    placements = existing.groupBy("uri").agg(
        F.max(struct(*placement_cols)).alias("_place")
    )
    current_cols = {
        name: [col(name)] if name in docs.columns else [] for name in placement_cols
    }
    filled_cols = {
        name: coalesce(*current_cols[name], col("_place")[name])
        for name in placement_cols
    }
    return docs.join(placements, "uri", "left").withColumns(filled_cols).drop("_place")


def resolve_upserts(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the incoming documents that an upsert would write, deduplicated by URI.

    `outcome` is `inserted` or `replaced`. A replacement inherits the existing document's placement.
    """
    return _add_upsert_outcome(_deduplicate_incoming(incoming, order_by), existing)


def upsert_by_uri(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert documents into a table, fully replacing any existing document with the same URI.

    `outcome` is `inserted`, `replaced` or `kept`; kept documents retain all their columns.
    The upsert is idempotent: repeating it changes no document.
    """
    upserts = _deduplicate_incoming(incoming, order_by)
    unchanged = excluding(existing, upserts.select("uri"), ["uri"]).withColumn(
        "outcome", lit("kept")
    )
    return unchanged.unionByName(
        _add_upsert_outcome(upserts, existing), allowMissingColumns=True
    )


def _deduplicate_incoming(incoming: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return materialize(deduplicate_by_uri(incoming, order_by).select(*DOCUMENT_COLUMNS))


def _add_upsert_outcome(upserts: DataFrame, existing: DataFrame) -> DataFrame:
    placement_aggs = (
        F.max(name).alias(name)
        for name in PLACEMENT_COLUMNS
        if name in existing.columns
    )
    replaced = (
        bloom_prefilter(existing, upserts, ["uri"])
        .groupBy("uri")
        .agg(lit("replaced").alias("outcome"), *placement_aggs)
    )
    return upserts.join(replaced, "uri", "left").fillna("inserted", ["outcome"])


def reconcile(
    view: DataFrame, docs: DataFrame, columns: Sequence[str], key: str | None = None
) -> DataFrame:
    """Compare a relational view with the flat documents generated from it, on the given columns.

    A key's `status` is `missing` if it has no document, `extra` if it has no row, `match` if any of
    its rows matches the document, and `stale` otherwise. Uses two aggregations instead of a join,
    so skewed keys add no extra cost.
    """
    expected = view.select(
        row_key(view, key).alias("uri"),
        array(*(flat_text(view.schema[name]) for name in columns)).alias("values"),
        lit(True).alias("is_row"),
    ).filter(col("uri").isNotNull())
    fields = {f"value_{i}": Member([name], "string") for i, name in enumerate(columns)}
    actual = documents_to_rows(docs, fields).select(
        "uri", array(*fields).alias("values"), lit(False).alias("is_row")
    )
    has_doc = col("has_doc")
    value_counts = (
        expected.unionByName(actual)
        .groupBy("uri", "values")
        .agg(
            count_if("is_row").alias("n_rows"), bool_or(~col("is_row")).alias("has_doc")
        )
    )
    status = (
        when(~bool_or(has_doc), "missing")
        .when(F.sum("n_rows") == 0, "extra")
        .when(bool_or(has_doc & (col("n_rows") > 0)), "match")
        .otherwise("stale")
    )
    return value_counts.groupBy("uri").agg(
        F.sum("n_rows").alias("n_view_rows"), status.alias("status")
    )


def find_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Return documents whose body duplicates that of `kept_uri`, the smallest URI with that body.

    Bodies are read once and compared by SHA-256 hash, so they are never shuffled.
    """
    body_hashes = materialize(docs.select("uri", digest("content").alias("body")))
    duplicate_groups = (
        body_hashes.groupBy("body")
        .agg(F.min("uri").alias("kept_uri"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        salted_join(body_hashes, duplicate_groups, ["body"], "inner", ["uri"])
        .filter(col("uri") != col("kept_uri"))
        .drop("body")
    )
