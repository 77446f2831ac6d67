"""Collection filtering, tagging and statistics."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
)

from docferry.functions.columns import as_list, column
from docferry.functions.tags import Tag, distinct_tags, has_tag, to_tag_array
from docferry.plans.joins import prepare_join_keys, salted_join
from docferry.plans.scratch import materialize
from docferry.plans.sizes import shuffle_partitions

Names = str | Iterable[str] | None


class Selection(NamedTuple):
    """The arguments of `collection_filter`, bundled so a read can push them down to its files."""

    all_of: str | Sequence[str] | None = None
    any_of: str | Sequence[str] | None = None
    none_of: str | Sequence[str] | None = None

    @classmethod
    def of(cls, collections: "Collections") -> "Selection":
        return collections if isinstance(collections, cls) else cls(collections)


CollectionFilter = Selection | str | None
"""A `Selection`, a single collection name, or None for all documents."""


def collection_filter(
    docs: DataFrame, all_of: Names = None, any_of: Names = None, none_of: Names = None
) -> DataFrame:
    """Keep documents in every `all_of`, at least one `any_of` and no `none_of` collection."""
    for name in as_list(all_of):
        docs = docs.filter(has_tag(name))
    if any_of_names := as_list(any_of):
        docs = docs.filter(arrays_overlap("collections", lit(any_of_names)))
    for name in as_list(none_of):
        docs = docs.filter(~has_tag(name))
    return docs


def collection_uris(docs: DataFrame, collection: str | None) -> DataFrame:
    """Return a collection's URIs and placement columns without reading the document bodies."""
    return collection_filter(docs, collection).drop("content", "collections")


def collection_count(docs: DataFrame, collection: str) -> DataFrame:
    """Return a single row with the collection's `n_docs`, which is 0 if no document has the tag."""
    return collection_filter(docs, collection).agg(count("*").alias("n_docs"))


def fetch_by_uri(docs: DataFrame, uris: DataFrame | Iterable[str]) -> DataFrame:
    """Return the documents with the given URIs, once each. Null and unknown URIs are ignored.

    A short list of strings is pushed down to the scan; a DataFrame must have a `uri` column.
    """
    if isinstance(uris, DataFrame):
        return docs.join(prepare_join_keys(uris, ["uri"]), "uri", "left_semi")
    return docs.filter(col("uri").isin(as_list(uris)))


def tag_collections(docs: DataFrame, *collections: Tag) -> DataFrame:
    """Add literal or per-document tags to the existing ones. Null and empty names are ignored."""
    return docs.withColumn(
        "collections", array_union(distinct_tags(), to_tag_array(collections))
    )


def explode_collections(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per document and distinct tag, with `collection` and the given columns."""
    projected_df = docs.select(*columns, distinct_tags().alias("collection"))
    return projected_df.withColumn("collection", explode("collection"))


def collection_counts(docs: DataFrame, expected: Names = None) -> DataFrame:
    """Return `n_docs` and `n_bytes` per collection, including `expected` ones that are empty."""
    doc_sizes = explode_collections(
        docs, lit(1).alias("n"), octet_length("content").alias("bytes")
    )
    placeholders = docs.sparkSession.range(1, numPartitions=1).select(
        lit(0), lit(0), explode(to_tag_array(as_list(expected)))
    )
    return (
        doc_sizes.union(placeholders)
        .groupBy("collection")
        .agg(
            F.sum("n").alias("n_docs"),
            coalesce(F.sum("bytes"), lit(0)).alias("n_bytes"),
        )
    )


def collection_overlap(docs: DataFrame) -> DataFrame:
    """Return the shared document count and both sizes for each pair of overlapping collections.

    Documents are pre-aggregated by distinct tag set, so pairs are generated once per set rather than
    per document. Pairing a tag with itself gives the collection's size in the same pass.
    """
    tag_set_counts = docs.groupBy(distinct_tags().alias("tags")).count()
    remaining_tags = F.slice("tags", col("place") + 1, size("tags"))
    pair_counts = materialize(
        tag_set_counts.select("*", posexplode("tags").alias("place", "collection_a"))
        .select("collection_a", explode(remaining_tags).alias("collection_b"), "count")
        .groupBy("collection_a", "collection_b")
        .agg(F.sum("count").alias("n_both"))
    )
    is_self_pair = col("collection_a") == col("collection_b")
    collection_sizes = pair_counts.filter(is_self_pair).drop("collection_b")
    overlaps = pair_counts.filter(~is_self_pair)
    for side, other in (("a", "b"), ("b", "a")):
        side_sizes = collection_sizes.toDF(f"collection_{side}", f"n_{side}")
        overlaps = salted_join(
            overlaps,
            side_sizes,
            [f"collection_{side}"],
            "inner",
            [f"collection_{other}"],
        )
    return overlaps.select("collection_a", "collection_b", "n_both", "n_a", "n_b")


def shard_balance(docs: DataFrame, batch_size: int) -> DataFrame:
    """Report how each collection is distributed across shards, including those with none of it.

    `load_ratio` measures skew as the shard's document count divided by the collection's mean per
    shard. The highest ratio determines how long a parallel read takes.
    """
    doc_sizes = docs.select(
        "host", "shard", "collections", octet_length("content").alias("bytes")
    )
    # The outer explode keeps the shards that hold only untagged documents.
    shard_stats = materialize(
        doc_sizes.withColumn("collection", explode_outer(distinct_tags()))
        .groupBy("collection", "host", "shard")
        .agg(count("*").alias("n_docs"), F.sum("bytes").alias("n_bytes"))
    )
    shards = shard_stats.select("host", "shard").distinct()
    totals = (
        shard_stats.filter(col("collection").isNotNull())
        .groupBy("collection")
        .agg(F.sum("n_docs").alias("total"))
    )

    # The report needs the cross product of collections and shards. Hashing the shards into buckets
    # parallelizes that join without assuming that either side is small.
    n_buckets = shuffle_partitions(docs)
    grid_df = totals.withColumn(
        "block", explode(sequence(lit(0), lit(n_buckets - 1)))
    ).join(
        shards.withColumn("block", pmod(F.hash("host", "shard"), lit(n_buckets))),
        "block",
    )
    n_shards = shards.agg(count("*")).scalar()
    # A struct join key is null-safe, so documents with no host or shard assigned yet still match.
    placement_key = struct("host", "shard").alias("place")
    grid_df = grid_df.select("collection", placement_key, "total")
    keyed_stats = shard_stats.select("collection", placement_key, "n_docs", "n_bytes")
    return (
        grid_df.join(keyed_stats, ["collection", "place"], "left")
        .fillna(0, ["n_docs", "n_bytes"])
        .select(
            "collection",
            "place.*",
            "n_docs",
            "n_bytes",
            ceil(col("n_docs") / batch_size).alias("n_batches"),
            (col("n_docs") / (col("total") / n_shards)).alias("load_ratio"),
        )
    )


def preview(
    df: DataFrame, columns: Sequence[str], n: int = 20, order_by: Names = None
) -> DataFrame:
    """Return the first `n` rows of the given columns, numbered by `row_no`.

    The result is deterministic if `order_by` is unique. Each task keeps only its top `n` rows,
    which avoids a full sort.
    """
    sort_cols = [column(name) for name in as_list(order_by)]
    top_df = df.orderBy(*sort_cols).limit(n) if sort_cols else df.limit(n)
    row_no = row_number().over(Window.orderBy(*(sort_cols or [lit(0)])))
    return top_df.select(row_no.alias("row_no"), *map(column, columns))
