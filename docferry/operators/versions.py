"""Point-in-time reads over a document store and its change log.

The current version of a URI is its change with the greatest `ts`, with ties broken by `seq`, or its
stored document if it has no changes. Out-of-order and duplicate changes do not affect the result.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from docferry.functions.columns import column, digest
from docferry.functions.tags import distinct_tags, has_tag
from docferry.operators.collections import collection_filter
from docferry.operators.loading import DOCUMENT_COLUMNS, inherit_placement, exclude_uris
from docferry.plans.filters import bloom_prefilter
from docferry.plans.joins import prepare_join_keys, salted_join
from docferry.plans.latest import latest_per_key
from docferry.plans.scratch import materialize
from docferry.plans.windows import lag, last_non_null, lead, row_number, sliced_window

CHANGE_ORDER = ["ts", "seq"]
CHANGE_COLUMNS = [*DOCUMENT_COLUMNS, *CHANGE_ORDER, "deleted"]

Instant = str | int | date
"""A value of the log's `ts` column, or a string that Spark can cast to one."""


def timestamp_literal(log: DataFrame, value: Instant) -> Column:
    """Return a literal cast to the type of the log's `ts` column, to allow predicate pushdown."""
    return lit(str(value)).cast(log.schema["ts"].dataType)


def snapshot_read(
    log: DataFrame,
    as_of: Instant | None = None,
    collection: str | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """Return the live documents at `as_of` (default: latest), with their `ts` and `seq`.

    Documents in `store` are included with null `ts` and `seq`, unless a change supersedes them.
    """
    if as_of is not None:
        log = log.filter(col("ts") <= timestamp_literal(log, as_of))
    # A version that is deleted or in other collections must still supersede older versions, so its
    # body is nulled here and the row is filtered out only after the latest version is selected.
    body = when(_is_visible(collection), struct("content", "collections")).alias("body")
    live_df = (
        latest_per_key(log.select("uri", body, *CHANGE_ORDER), ["uri"], CHANGE_ORDER)
        .filter(col("body").isNotNull())
        .select("uri", "body.*", *CHANGE_ORDER)
    )
    if store is None:
        return live_df
    unchanged_df = exclude_uris(collection_filter(store, collection), log)
    return live_df.unionByName(
        unchanged_df.select("uri", "content", "collections"), allowMissingColumns=True
    )


def apply_change_log(store: DataFrame, log: DataFrame) -> DataFrame:
    """Apply all upserts and deletes to the stored documents, adding `ts` and `seq`.

    Unchanged documents keep all their columns; updated documents keep their `host` and `shard`.
    """
    changed_df = inherit_placement(snapshot_read(log), store)
    return changed_df.unionByName(exclude_uris(store, log), allowMissingColumns=True)


def get_latest_versions(
    store: DataFrame, log: DataFrame, placements: DataFrame | None = None
) -> DataFrame:
    """Like `apply_change_log`, but keep each deleted URI as a tombstone row with `deleted` set.

    Changed documents inherit their placement from `placements`, which defaults to the store.
    """
    latest_df = latest_per_key(log.select(*CHANGE_COLUMNS), ["uri"], CHANGE_ORDER)
    changed_df = inherit_placement(latest_df, placements or store)
    versions_df = changed_df.unionByName(
        exclude_uris(store, log), allowMissingColumns=True
    )
    return versions_df.fillna(False, ["deleted"])


def count_at_snapshot(
    store: DataFrame, log: DataFrame, collection: str, as_of: Instant | None = None
) -> DataFrame:
    """Return one row with the collection's `n_docs` at `as_of`, without reading document bodies."""
    if as_of is not None:
        log = log.filter(col("ts") <= timestamp_literal(log, as_of))
    changes_df = log.select(
        "uri", *CHANGE_ORDER, _is_visible(collection).alias("counts")
    )
    stored_df = collection_filter(store, collection).select(
        "uri", lit(True).alias("counts")
    )
    versions_df = changes_df.unionByName(stored_df, allowMissingColumns=True)
    return latest_per_key(versions_df, ["uri"], CHANGE_ORDER).agg(
        count_if("counts").alias("n_docs")
    )


def snapshot_diff(
    store: DataFrame, log: DataFrame, since: Instant, until: Instant
) -> DataFrame:
    """Return documents `added`, `removed` or `modified` between two snapshots, with the new body.

    Only URIs that changed in the interval can differ. Their old state is reduced to a digest and a
    set of tags, so only the new bodies are shuffled.
    """
    is_earlier = col("ts") <= timestamp_literal(log, since)
    is_live = ~col("deleted")
    fingerprint = struct(digest("content").alias("body"), distinct_tags().alias("tags"))

    changes_df = log.filter(
        ~is_earlier & (col("ts") <= timestamp_literal(log, until))
    ).select(
        "uri",
        *CHANGE_ORDER,
        when(is_live, struct("content", "collections")).alias("new"),
    )
    changed_uris = prepare_join_keys(changes_df, ["uri"])
    history_df = log.filter(is_earlier).select(
        "uri", *CHANGE_ORDER, when(is_live, fingerprint).alias("old")
    )
    stored_df = store.select("uri", fingerprint.alias("old"))
    baseline_df = latest_per_key(
        history_df.unionByName(stored_df, allowMissingColumns=True),
        ["uri"],
        CHANGE_ORDER,
    ).join(changed_uris, "uri", "left_semi")

    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    body_changed = when(in_both, ~old["body"].eqNullSafe(digest(new["content"])))
    tags_changed = when(in_both, old["tags"] != distinct_tags(new["collections"]))
    change_kind = (
        when(in_both, when(body_changed | tags_changed, "modified"))
        .when(new.isNotNull(), "added")
        .when(old.isNotNull(), "removed")
    )
    return (
        latest_per_key(changes_df, ["uri"], CHANGE_ORDER)
        .join(baseline_df.select("uri", "old"), "uri", "left")
        .select(
            "uri",
            change_kind.alias("change_kind"),
            body_changed.alias("body_changed"),
            tags_changed.alias("tags_changed"),
            new["content"].alias("content"),
        )
        .filter(col("change_kind").isNotNull())
    )


def version_history(log: DataFrame) -> DataFrame:
    """Return each change as a numbered version, valid from its `ts` until the next version's `ts`.

    `operation` is `create`, `update`, `delete`, or `rewrite` when the body did not change.
    """
    changes_df = log.select(
        "uri", *CHANGE_ORDER, "deleted", digest("content").alias("body")
    )
    versions_df = sliced_window(
        changes_df.distinct(),
        ["uri"],
        CHANGE_ORDER,
        version_no=row_number(),
        valid_to=lead("ts"),
        previous=lag(struct("deleted", "body")),
    )
    previous = col("previous")
    operation = (
        when(col("deleted"), "delete")
        .when(previous.isNull() | previous["deleted"], "create")
        .when(previous["body"].eqNullSafe(col("body")), "rewrite")
        .otherwise("update")
    )
    return versions_df.select(
        "seq",
        "uri",
        "version_no",
        col("ts").alias("valid_from"),
        "valid_to",
        operation.alias("operation"),
    )


def fetch_as_of(requests: DataFrame, store: DataFrame, log: DataFrame) -> DataFrame:
    """As-of join requests of `request_id`, `uri` and `as_of` (null for latest) to their versions.

    `status` is `found`, `deleted` or `unknown`. Requests and changes are sorted into one timeline
    per URI, where each request matches the preceding change, so the cost scales with the sum of
    their row counts, not the product. Bodies are fetched afterwards, for matched versions only.
    """
    index_df = log.select("uri", *CHANGE_ORDER, "deleted").distinct()
    changes_df = salted_join(
        index_df,
        prepare_join_keys(requests, ["uri"]),
        ["uri"],
        "left_semi",
        ["seq"],
        sample_from=log,
    ).withColumn("newest", lit(False))
    request_events_df = requests.select(
        "uri",
        col("as_of").isNull().alias("newest"),
        col("as_of").alias("ts"),
        "request_id",
    )
    is_request = col("request_id").isNotNull()
    # Changes have a null request_id, so they sort before requests with the same timestamp.
    timeline_df = sliced_window(
        changes_df.unionByName(request_events_df, allowMissingColumns=True),
        ["uri"],
        ["newest", "ts", "request_id", "seq"],
        change=last_non_null(when(~is_request, struct("seq", "deleted"))),
    )
    resolved_df = materialize(
        timeline_df.filter(is_request).select(
            "request_id", struct("uri", "change.seq").alias("version"), "change.deleted"
        )
    )

    upserts_df = log.filter(~col("deleted"))
    log_bodies_df = upserts_df.select(struct("uri", "seq").alias("version"), "content")
    null_seq = lit(None).cast(log.schema["seq"].dataType).alias("seq")
    stored_bodies_df = store.select(struct("uri", null_seq).alias("version"), "content")
    # Filter out unrequested bodies in the scan stage, before the deduplication shuffle.
    bodies_df = (
        bloom_prefilter(
            log_bodies_df.unionByName(stored_bodies_df), resolved_df, ["version"]
        )
        .dropDuplicates(["version"])
        .withColumn("found", lit(True))
    )
    status = (
        when(col("found"), "found").when(col("deleted"), "deleted").otherwise("unknown")
    )
    return salted_join(
        resolved_df, bodies_df, ["version"], "left", ["request_id"]
    ).select("request_id", status.alias("status"), "version.seq", "content")


def compact_change_log(log: DataFrame, horizon: Instant) -> DataFrame:
    """Return the deduplicated changes that are visible to snapshots at or after `horizon`.

    A URI's last change up to the horizon is retained even if it is a delete, because the tombstone
    must still supersede the stored document.
    """
    version_key = when(
        col("ts") > timestamp_literal(log, horizon), struct(*CHANGE_ORDER)
    )
    compacted_df = latest_per_key(
        log.withColumn("_slot", version_key), ["uri", "_slot"], CHANGE_ORDER
    )
    return compacted_df.select(*map(column, log.columns))


def daily_collection_sizes(
    store: DataFrame, log: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the end-of-day `n_docs` of every non-empty collection for each day in a date range.

    Uses a running total instead of snapshots: each document contributes +1 on the day it enters a
    collection and -1 on the day it leaves. Every window partition has at most one row per day.
    """
    changes_df = log.filter(
        col("ts") < timestamp_literal(log, last_day + timedelta(days=1))
    ).select(
        "uri",
        greatest(col("ts").cast("date"), lit(first_day)).alias("day"),
        *CHANGE_ORDER,
        when(~col("deleted"), col("collections")).alias("tags"),
    )
    stored_df = store.select(
        "uri", lit(first_day).alias("day"), col("collections").alias("tags")
    )
    daily_states_df = latest_per_key(
        changes_df.unionByName(stored_df, allowMissingColumns=True),
        ["uri", "day"],
        CHANGE_ORDER,
    ).withColumn("before", F.lag("tags").over(Window.partitionBy("uri").orderBy("day")))

    deltas_df = (
        compute_collection_deltas(daily_states_df, col("before"), col("tags"), "day")
        .groupBy("collection", "day")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    collection_window = Window.partitionBy("collection").orderBy("day")
    until = coalesce(date_sub(F.lead("day").over(collection_window), 1), lit(last_day))
    return (
        deltas_df.withColumns(
            {"n_docs": F.sum("n_docs").over(collection_window), "until": until}
        )
        .filter("n_docs > 0")
        .select(
            explode(sequence("day", "until")).alias("as_of_day"), "collection", "n_docs"
        )
    )


def compute_collection_deltas(
    df: DataFrame, before: Column, after: Column, *columns: str
) -> DataFrame:
    """Return `collection` and `n_docs` deltas: +1 per tag added to a row, -1 per tag removed."""
    empty_tags = array().cast("array<string>")
    old = coalesce(before, empty_tags)
    new = coalesce(after, empty_tags)
    tag_deltas = stack(
        lit(2), array_except(new, old), lit(1), array_except(old, new), lit(-1)
    )
    return (
        df.filter(old != new)
        .select(*columns, tag_deltas.alias("tags", "n_docs"))
        .select(*columns, explode("tags").alias("collection"), "n_docs")
        .filter(col("collection").isNotNull())
    )


def _is_visible(collection: str | None) -> Column:
    is_live = ~col("deleted")
    return is_live if collection is None else is_live & has_tag(collection)
