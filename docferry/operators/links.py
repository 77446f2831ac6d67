"""Traverse links: top-level string members that hold the URI of another document.

Chains can be any length and may contain cycles. Both traversals use pointer doubling, so a chain of
a million links takes about twenty iterations. Each iteration is materialized to the shared folder.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, struct, when

from docferry.operators.collections import collection_uris
from docferry.operators.extraction import Member, documents_to_rows
from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize, materialize_split


def extract_links(docs: DataFrame, link_names: Sequence[str]) -> DataFrame:
    """Return one row per link, with `uri`, `link_name` and `target_uri`."""
    fields = {
        f"link_{i}": Member([name], "string") for i, name in enumerate(link_names)
    }
    link_structs = [
        struct(lit(name).alias("link_name"), col(field).alias("target_uri"))
        for name, field in zip(link_names, fields)
    ]
    return (
        documents_to_rows(docs, fields)
        .select("uri", inline(array(*link_structs)))
        .filter(col("target_uri").isNotNull())
    )


def dangling_references(docs: DataFrame, link_names: Sequence[str]) -> DataFrame:
    """Return links whose target does not exist, with `n_links` counting links to that target."""
    links = materialize(extract_links(docs, link_names))
    missing_targets = (
        links.groupBy("target_uri")
        .agg(count("*").alias("n_links"))
        .join(docs.select(col("uri").alias("target_uri")), "target_uri", "left_anti")
    )
    return salted_join(links, missing_targets, ["target_uri"], "inner", ["uri"]).select(
        *links.columns, "n_links"
    )


def resolve_link_chains(docs: DataFrame, collection: str, name: str) -> DataFrame:
    """Follow the link `name` from each document in a collection to the end of its chain.

    `chain_status` is `root`, `broken` (the last link is dangling) or `loop`. `top_uri` is the last
    document reached and `n_steps` is the number of links followed; both are null for a loop.
    """
    links = materialize(extract_links(docs, [name]).drop("link_name"))
    initial_chains = _init_chains(docs, links)
    is_unresolved = col("chain_status").isNull()
    unresolved, newly_resolved = materialize_split(initial_chains, is_unresolved)
    resolved_parts = [newly_resolved]
    # Each iteration resolves at least one chain while any acyclic ones remain. The rest are loops.
    while unresolved and newly_resolved:
        extended = _extend_chains(
            unresolved, _union_optional(unresolved, *resolved_parts)
        )
        unresolved, newly_resolved = materialize_split(extended, is_unresolved)
        resolved_parts.append(newly_resolved)

    chains = _union_optional(unresolved, *resolved_parts) or initial_chains
    has_no_link = col("top_uri").isNull()
    status = (
        when(has_no_link, "root")
        .when(is_unresolved, "loop")
        .otherwise(col("chain_status"))
    )
    start_uris = collection_uris(docs, collection).select("uri")
    return start_uris.join(chains, "uri", "left").select(
        "uri",
        status.alias("chain_status"),
        when(has_no_link, col("uri"))
        .when(~is_unresolved, col("top_uri"))
        .alias("top_uri"),
        when(has_no_link, 0)
        .when(~is_unresolved, col("n_steps"))
        .cast("int")
        .alias("n_steps"),
    )


def _init_chains(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve the first hop of each chain. `chain_status` is null if the target also has a link."""
    targets = (
        docs.select("uri")
        .join(links.select("uri", lit(True).alias("goes_on")), "uri", "left")
        .select(
            col("uri").alias("target_uri"), col("goes_on").isNotNull().alias("goes_on")
        )
    )
    is_broken = col("goes_on").isNull()
    return salted_join(links, targets, ["target_uri"], "left", ["uri"]).select(
        "uri",
        when(is_broken, col("uri")).otherwise(col("target_uri")).alias("top_uri"),
        when(is_broken, 0).otherwise(1).cast("bigint").alias("n_steps"),
        when(is_broken, "broken").when(~col("goes_on"), "root").alias("chain_status"),
    )


def _extend_chains(unresolved: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the known chain that starts at its `top_uri`."""
    next_chains = known.toDF("top_uri", "next_uri", "next_steps", "next_status")
    return salted_join(unresolved, next_chains, ["top_uri"], "inner", ["uri"]).select(
        "uri",
        col("next_uri").alias("top_uri"),
        (col("n_steps") + col("next_steps")).alias("n_steps"),
        col("next_status").alias("chain_status"),
    )


def fetch_linked_documents(
    docs: DataFrame, collection: str, link_names: Sequence[str]
) -> DataFrame:
    """Return a collection and all documents reachable from it, with the minimum `n_hops` to each.

    Runs a breadth-first search with shortcut edges spanning 2, 4, 8 or more links. Shortcuts are
    built per `lane`, a subgraph with at most one outgoing edge per document, so each doubling adds
    few edges. Distances are exact because every shortcut is a real path and a document is revisited
    whenever a shorter path is found. Each iteration writes only the distances that it improves.
    """
    links = materialize(extract_links(docs, link_names))
    edges = links.select("uri", "target_uri", lit(1).cast("bigint").alias("hops"))
    shortcuts = _build_shortcut_edges(links)
    # A shortest path cannot exceed the total link count, which caps the doubling around cycles.
    doublings_left = links.count().bit_length() - 1

    start_uris = collection_uris(docs, collection).select("uri")
    frontier = reached = materialize(
        start_uris.withColumn("n_hops", lit(0).cast("bigint"))
    )
    while frontier := _materialize_if_nonempty(_improved(frontier, reached, edges)):
        reached = _union_optional(reached, frontier)
        if (
            shortcuts
            and doublings_left
            and (shortcuts := _materialize_if_nonempty(_double_shortcuts(shortcuts)))
        ):
            edges = _union_optional(edges, shortcuts.drop("lane"))
            doublings_left = doublings_left - 1
    distances = reached.groupBy("uri").agg(F.min("n_hops").cast("int").alias("n_hops"))
    return distances.join(docs, "uri")


def _build_shortcut_edges(links: DataFrame) -> DataFrame:
    """Build the initial shortcuts: one `lane` per link name, plus one for chains that mix names.

    The mixed lane follows the smallest target URI that has outgoing links. Documents without
    incoming links are excluded because they are never visited after the first iteration.
    """
    targets = links.select(col("target_uri").alias("uri")).distinct()
    inner_links = links.join(targets, "uri", "left_semi")
    sources = links.select(col("uri").alias("target_uri")).distinct()
    mixed_edges = (
        salted_join(
            inner_links,
            sources,
            ["target_uri"],
            "left_semi",
            ["uri"],
            sample_from=links,
        )
        .groupBy("uri")
        .agg(lit("").alias("lane"), F.min("target_uri").alias("target_uri"))
    )
    named_edges = inner_links.select(
        "uri", concat(lit("."), "link_name").alias("lane"), "target_uri"
    )
    return materialize(
        named_edges.union(mixed_edges).withColumn("hops", lit(1).cast("bigint"))
    )


def _improved(frontier: DataFrame, reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the frontier's outgoing edges and return the distances that are new or shorter."""
    known = reached.select("uri", col("n_hops").alias("known"))
    candidates = frontier.join(edges, "uri").select(
        col("target_uri").alias("uri"), (col("n_hops") + col("hops")).alias("n_hops")
    )
    return (
        known.unionByName(candidates, allowMissingColumns=True)
        .groupBy("uri")
        .agg(F.min("known").alias("known"), F.min("n_hops").alias("n_hops"))
        .filter("n_hops < known OR known IS NULL")
        .drop("known")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    next_edges = shortcuts.select(
        "lane", col("uri").alias("target_uri"), col("target_uri").alias("beyond")
    )
    return salted_join(
        shortcuts, next_edges, ["lane", "target_uri"], "inner", ["uri"]
    ).select(
        "uri",
        "lane",
        col("beyond").alias("target_uri"),
        (col("hops") * 2).alias("hops"),
    )


def _materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    return materialize_split(rows, lit(True))[0]


def _union_optional(*dfs: DataFrame | None) -> DataFrame | None:
    present_dfs = [df for df in dfs if df is not None]
    return reduce(DataFrame.unionByName, present_dfs) if present_dfs else None
