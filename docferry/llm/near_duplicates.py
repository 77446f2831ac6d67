"""Near-duplicate detection using min-max hashing and locality-sensitive hashing (LSH).

1. Each permutation of a text's shingles yields two signature values: the minimum and the maximum.
   Each matches between two texts with probability equal to their Jaccard similarity, so this needs
   half as many permutations as standard MinHash and has slightly lower variance.
2. Texts with identical shingle sets are collapsed into one node. Nodes that match on a signature
   band share an LSH bucket.
3. Each bucket member is compared with a single pivot using the full shingle sets. If all of them
   match the pivot, the bucket is resolved in a linear number of comparisons.
4. Nodes in unresolved buckets go through an exact search that uses prefix filtering on their rarest
   shingles. Common boilerplate falls outside these prefixes, so it adds no cost to the search.
5. When many texts are variants of one template, even their rarest shingles are shared. Two nodes
   that share one become a candidate pair only if their parity sketches and additional min-max
   values are close enough, which takes a few bit counts inside the join. Full sets are therefore
   fetched only for likely matches.

Bucket sizes are not capped. A similar pair is missed only if no band matches or too few of the
additional values do. `SimilarityConfig.miss_rate` bounds the probability of each case.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from docferry.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    map_texts,
    owners,
    random_uint64,
    mix64,
    shingle_hashes,
    to_struct_array,
    expand_struct,
)
from docferry.llm.components import connected_components
from docferry.llm.rows import (
    LOCATOR,
    ensure_materialized,
    fetch_by_locator,
    field,
    pack_with_locator,
    row_sort_key,
    unpack_rows,
    drop_by_locator,
)
from docferry.plans.filters import bloom_prefilter
from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize, materialize_and_cleanup

_PARITY_WORDS = 16
_LOW_BITS = 0x5555555555555555


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity for two shingle sets to match, compared as an exact fraction."""

    values_per_band: int = 6
    miss_rate: float = 1e-6
    """Probability that a pair exactly at the threshold shares no bucket. Sets the band count."""

    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or min(self.shingle_words, self.values_per_band) < 1
        ):
            raise ValueError(
                "The threshold must lie between 0 and 1, and the widths be positive"
            )

    @property
    def permutations(self) -> int:
        bands = math.log(self.miss_rate) / math.log1p(
            -(self.threshold**self.values_per_band)
        )
        return math.ceil(bands / 2) * self.values_per_band

    @property
    def most_disagreements(self) -> int:
        """Maximum number of 2-bit min-max values that may differ between matching sets."""
        n = 2 * self.permutations
        p_mismatch = (1 - self.threshold) * 3 / 4

        def log_tail_bound(count: int) -> float:
            """Return the log Chernoff bound on the probability of at least `count` mismatches."""
            terms = (count, p_mismatch), (n - count, 1 - p_mismatch)
            return sum(
                observed * math.log(n * prob / observed) for observed, prob in terms
            )

        counts = range(math.ceil(n * p_mismatch), n)
        return next(
            (k - 1 for k in counts if log_tail_bound(k) <= math.log(self.miss_rate)), n
        )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, adding `n_shingles`, `component_id` and `kept` to every row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    width has one shingle; a null or blank text has none and matches nothing. `component_id` is the
    smallest id in the row's connected component. Exactly one row per component is kept, even if its
    id is duplicated; a null id is kept only if the component has no non-null id. Each text is
    shingled in full, so task memory scales with the longest text.
    """
    rows = pack_with_locator(ensure_materialized(docs))
    marked = rows.join(
        materialize_and_cleanup(partial(_mark_near_duplicates, rows, similarity)),
        LOCATOR,
    )
    return unpack_rows(marked, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only the rows that `near_duplicates` marks as kept, with their columns unchanged."""
    rows = pack_with_locator(ensure_materialized(docs))
    marked = materialize_and_cleanup(partial(_mark_near_duplicates, rows, similarity))
    return drop_by_locator(rows, marked.filter(~col("kept")))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    hashes, offsets = shingle_hashes(texts, width)
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def min_max_signatures(
    hashes: np.ndarray, starts: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return each non-empty set's minima under `count` permutations, followed by its maxima."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    multipliers, increments = (
        random_uint64(2 * count, seed).astype(np.uint32).reshape(2, count)
    )
    signatures = np.empty((2, count, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for i in range(count):
        np.multiply(values, multipliers[i] | 1, out=permuted)
        permuted += increments[i]
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * count, -1).T


def _compute_lsh_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    count = similarity.permutations
    width = similarity.values_per_band
    signatures = min_max_signatures(
        hashes, offsets[:-1][sizes > 0], count, similarity.seed
    )
    bands = signatures.reshape(len(signatures), 2 * count // width, width)
    buckets = np.arange(bands.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    for i in range(width):
        buckets = mix64(buckets + bands[:, :, i])
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b]) if b > a else None
        for a, b in pairwise(offsets)
    ]
    return to_struct_array(
        n_shingles=sizes,
        set_digest=pa.array(digests, pa.binary()),
        buckets=to_list_array(
            lengths_to_offsets((sizes > 0) * bands.shape[1]),
            buckets.ravel().view(np.int64),
        ),
    )


def _compute_shingle_arrays(width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingle_sets(texts, width)
    return to_list_array(offsets, hashes.view(np.int64))


def _mark_near_duplicates(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_schema = "n_shingles bigint, set_digest binary, buckets array<bigint>"
    sketch = map_texts(
        field("text"), partial(_compute_lsh_sketches, similarity), sketch_schema
    )
    sort_key = row_sort_key(field("doc_id"), xxhash64(field("text"))).alias("entry")
    sketches = materialize(
        rows.select(sort_key, sketch.alias("sketch")).select("entry", "sketch.*")
    )
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(F.min("entry").alias("entry"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(rows, nodes, similarity)

    labeled = materialize(
        _with_roots(nodes, components).select("set_digest", "entry", "root")
    )
    canonical = labeled.groupBy("root").agg(F.min("entry").alias("keeper"))
    canonical = salted_join(
        labeled.drop("entry"), canonical, ["root"], "inner", ["set_digest"]
    )
    joined = salted_join(
        sketches.drop("buckets"), canonical, ["set_digest"], "left", ["entry"]
    )
    canonical_key = coalesce("keeper", "entry")
    return joined.select(
        col("entry")[LOCATOR].alias(LOCATOR),
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key[LOCATOR] == col("entry")[LOCATOR]).alias("kept"),
    )


def _find_components(
    rows: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component root of every node connected, even transitively, to a smaller node."""
    threshold = Fraction(str(similarity.threshold))
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    candidates = materialize(bloom_prefilter(node_buckets, shared_buckets, ["bucket"]))
    members = materialize(
        salted_join(candidates, shared_buckets, ["bucket"], "inner", ["node"])
    )

    to_fetch = nodes.join(members.select("node").distinct(), "node")
    to_fetch = materialize(
        to_fetch.select(col("entry")[LOCATOR].alias(LOCATOR), "node")
    )
    shingles = map_texts(
        "text",
        partial(_compute_shingle_arrays, similarity.shingle_words),
        "array<bigint>",
    )
    texts = fetch_by_locator(
        rows.select(LOCATOR, field("text").alias("text")), to_fetch
    )
    sets = materialize(texts.select("node", shingles.alias("shingles")))

    pivot_pairs = members.filter(col("node") != col("pivot"))
    edges = _confirmed(pivot_pairs.select("node", "pivot"), sets, threshold)
    # A bucket with two members is fully resolved by its single comparison.
    unresolved_buckets = (
        pivot_pairs.filter(col("members") > 2)
        .join(edges.toDF("node", "pivot"), ["node", "pivot"], "left_anti")
        .select("bucket")
        .distinct()
    )
    unresolved_nodes = salted_join(
        members, unresolved_buckets, ["bucket"], "left_semi", ["node"]
    )
    unresolved_sets = sets.join(unresolved_nodes.select("node").distinct(), "node")
    return _run_exact_search(materialize(unresolved_sets), edges, similarity)


def _run_exact_search(
    sets: DataFrame, edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components from `edges` plus all similar pairs within `sets`.

    Nodes that share a rare shingle are first compared with its pivot, the most representative of
    them. After that, only nodes in different components are compared, and only if they pass the
    sketch filters.
    """
    if sets.isEmpty():
        return connected_components(edges)
    threshold = Fraction(str(similarity.threshold))
    postings = _build_prefix_index(sets, threshold)
    partner = col("partner")
    size_filter = (col("size") <= partner["reach"]) & (partner["size"] <= col("reach"))
    pivot_pairs = postings.withColumn("partner", col("pivot")).filter(size_filter)
    edges = edges.union(
        _confirmed(pivot_pairs.select("node", "partner.node"), sets, threshold)
    )
    components = connected_components(edges)

    postings = materialize(_with_roots(postings, components))
    pivots = postings.filter(col("node") == col("pivot.node"))
    pivots = pivots.select("shingle", col("root").alias("pivot_root"))
    postings = salted_join(
        postings.drop("pivot"), pivots, ["shingle"], "inner", ["node"]
    )
    postings = materialize(
        postings.withColumn("strays", col("root") != col("pivot_root"))
    )
    unresolved = materialize(postings.filter("strays").select("shingle").distinct())
    if unresolved.isEmpty():
        return components
    postings = materialize(
        salted_join(postings, unresolved, ["shingle"], "left_semi", ["node"])
    )
    new_edges = _confirmed(
        _find_candidate_pairs(postings, sets, similarity), sets, threshold
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _find_candidate_pairs(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return node pairs that share a shingle and pass the sketch filters, smaller node first.

    At least one node in each pair is outside the pivot's component (the `strays` column).

    Parity bits differ only where the sets do, so the parity filter has no false negatives. It is
    the more selective filter but is weak on long texts, whereas the min-max filter works equally
    well at any length.
    """
    threshold = Fraction(str(similarity.threshold))
    numer = threshold.numerator
    denom = threshold.denominator
    sketch_cols = _sketch_column_names(similarity)

    @arrow_udf(", ".join(f"{name} bigint" for name in sketch_cols))
    def sketch(shingles: pa.Array) -> pa.Array:
        return _compute_bit_sketches(similarity, shingles)

    candidate_sets = sets.join(postings.select("node").distinct(), "node")
    sketches = materialize(
        expand_struct(candidate_sets, sketch("shingles")).drop("shingles")
    )
    # Each 64-bit word has its own column, so the join compares them without allocating objects.
    with_sketches = postings.drop("pivot_root").join(sketches, "node")
    renames = {
        name: f"other_{name}" for name in with_sketches.columns if name != "shingle"
    }
    unmatched = materialize(with_sketches.filter("strays").withColumnsRenamed(renames))

    xors = [f"({name} ^ other_{name})" for name in sketch_cols]
    parity_distance = " + ".join(f"bit_count{bits}" for bits in xors[:_PARITY_WORDS])
    masks = (
        f"({bits} | shiftright({bits}, 1)) & {_LOW_BITS}"
        for bits in xors[_PARITY_WORDS:]
    )
    mismatches = " + ".join(f"bit_count({bits})" for bits in masks)
    return (
        salted_join(with_sketches, unmatched, ["shingle"], "inner", ["node"], postings)
        .filter("root <> other_root AND (NOT strays OR node < other_node)")
        .filter("size <= other_reach AND other_size <= reach")
        .filter(
            f"({parity_distance}) * {denom + numer}L <= (size + other_size) * {denom - numer}"
        )
        .filter(f"{mismatches} <= {similarity.most_disagreements}")
        .select(least("node", "other_node"), greatest("node", "other_node"))
    )


def _compute_bit_sketches(similarity: SimilarityConfig, sets: pa.Array) -> pa.Array:
    """Sketch each set as the count parities of 1,024 shingle bins plus 2-bit min-max values."""
    hashes = sets.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(sets.value_lengths().to_numpy())
    n_bins = 64 * _PARITY_WORDS
    sketch_cols = _sketch_column_names(similarity)
    count = similarity.permutations
    bits = np.zeros((len(sets), 64 * len(sketch_cols)), np.uint8)
    np.bitwise_xor.at(bits, (owners(offsets), (hashes % n_bins).astype(np.int64)), 1)
    signatures = min_max_signatures(hashes, offsets[:-1], count, similarity.seed + 1)
    low_bits = bits[:, n_bins : n_bins + 4 * count]
    low_bits[:, 0::2], low_bits[:, 1::2] = signatures & 1, signatures >> 1 & 1
    words = np.packbits(bits, axis=1, bitorder="little").view("<i8")
    return to_struct_array(
        **dict(zip(sketch_cols, np.ascontiguousarray(words.T), strict=True))
    )


def _sketch_column_names(similarity: SimilarityConfig) -> list[str]:
    return [
        f"bits_{n}"
        for n in range(_PARITY_WORDS + math.ceil(4 * similarity.permutations / 64))
    ]


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the shingles that could be a node's rarest overlap with a match.

    If a shingle is the rarest one two nodes share, their overlap is at most `rest`, the number of
    the node's shingles from that one onward in rarest-first order. This determines `reach`, the
    size of the largest set the node could match through that shingle.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    exploded = sets.select(
        "node",
        F.size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequencies = exploded.groupBy("shingle").count().filter(col("count") > 1)
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = col("rest")
    size = col("size")
    max_size = col("reach")
    prefixes = materialize(
        salted_join(exploded, frequencies, ["shingle"], "inner", ["node"])
        .withColumn("rest", row_number().over(by_frequency_desc).cast("bigint"))
        .filter(max_overlap * denom >= size * numer)
        .withColumn("reach", expr(f"rest * {numer + denom} div {numer}") - size)
        .select("shingle", "node", "size", "reach")
    )
    pivot_key = struct((max_size / size).alias("typical"), "node", "size", "reach")
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max(pivot_key).alias("pivot"),
        F.min(size).alias("smallest"),
        F.max(max_size).alias("furthest"),
    )
    postings = salted_join(prefixes, shingle_stats, ["shingle"], "inner", ["node"])
    size_filter = (max_size >= col("smallest")) & (size <= col("furthest"))
    return materialize(postings.filter(size_filter).drop("smallest", "furthest"))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(pairs.toDF("a", "b").filter(col("a") != col("b")).distinct())
    with_first = salted_join(pairs, sets.toDF("a", "a_set"), ["a"], "inner", ["b"])
    with_both = salted_join(
        with_first, sets.toDF("b", "b_set"), ["b"], "inner", ["a"], pairs
    )
    return materialize(
        with_both.filter(_is_similar("a_set", "b_set", threshold)).select("a", "b")
    )


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _is_similar(a: str, b: str, threshold: Fraction) -> Column:
    overlap = F.size(array_intersect(a, b)).cast("bigint")
    size_sum = F.size(a).cast("bigint") + F.size(b)
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
