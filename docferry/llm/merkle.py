"""Merkle manifest for a table: a single root digest plus an inclusion proof for every row.

Each group of rows (for example, a source) has its own subtree, and the subtree roots are the leaves
of a top-level tree. Digests are lowercase hex SHA-256, and a parent's digest is the hash of its
children's concatenated digests.

Proofs are computed by pointer jumping. Every node starts with a pointer to its parent and one proof
step containing its siblings. Each self-join appends the ancestor's steps and adopts its pointer,
doubling the distance covered, so a tree of depth d needs about log2(d) joins. The leaves of a run
(those with the same parent) share every step but the first. They go through the joins as a single
row and the first step is added at the end, so per-row proofs are never shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from docferry.filesystem import Location
from docferry.functions.columns import ColumnOrName, column
from docferry.plans.joins import salted_join
from docferry.plans.scratch import (
    materialize,
    materialize_and_cleanup,
    materialize_split,
)
from docferry.plans.sizes import shuffle_partitions
from docferry.plans.windows import lead, row_number, sliced_window

DIGEST_CHARS = 64

_SALTS_PER_PARTITION = 4
_PROVEN = ("leaf", "subroot", "root", "proof")


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree configuration: the hashed columns, group and key columns, and fanout."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    key: str = "doc_id"
    fanout: int = 16

    def __post_init__(self):
        if self.fanout < 2 or not self.fields:
            raise ValueError("A tree needs fields, and a fanout of at least 2")

    def leaf(self) -> Column:
        """Hash a row's fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
        values = (column(name).cast("string") for name in self.fields)
        encoded = (concat(octet_length(v).cast("string"), lit(":"), v) for v in values)
        return sha2(concat(*(coalesce(value, lit("-")) for value in encoded)), 256)


class Manifest(NamedTuple):
    root: str | None
    shape: TreeShape

    leaves: DataFrame
    """One row per leaf: its `key`, `leaf` digest, `run` and `slot` (index within the run)."""

    runs: DataFrame
    """One row per `run`: its leaf `digests`, its `subroot` and the proof `steps` to the root."""

    def proofs(self) -> DataFrame:
        """Return the key, `leaf`, `subroot`, `root` and `proof` for each row.

        A proof lists the sibling digests `before` and `after` the node at each level, leaf first.
        """
        proofs_df = self._with_proofs(self.leaves.join(self.runs, "run"))
        return proofs_df.select(col("key").alias(self.shape.key), *_PROVEN)

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify rows, returning the `proofs` columns plus `folded_root` and `verified`.

        The root is recomputed from each row's digest and the proof of the matching leaf, falling
        back to the first leaf with the same key. A row with an unknown key has no proof and fails.
        """
        key = struct(column(self.shape.key).alias("key")).alias("boxed")
        hashed = rows.select(key, self.shape.leaf().alias("shown"))
        hashed = materialize(hashed.withColumn("number", monotonically_increasing_id()))
        first_leaf = F.min(struct("run", "slot", "leaf"))
        by_digest = self.leaves.groupBy(col("leaf").alias("shown")).agg(
            first_leaf.alias("same")
        )
        by_key = self.leaves.groupBy(struct("key").alias("boxed")).agg(
            first_leaf.alias("named")
        )
        joined = salted_join(hashed, by_digest, ["shown"], "left", ["number"])
        joined = salted_join(joined, by_key, ["boxed"], "left", ["number"], hashed)
        joined = joined.withColumn("place", coalesce("same", "named"))
        joined = materialize(joined.select("boxed.key", "shown", "number", "place.*"))
        proofs_df = self._with_proofs(
            salted_join(joined, self.runs, ["run"], "left", ["number"])
        )
        recomputed = proofs_df.select(
            col("key").alias(self.shape.key),
            *_PROVEN,
            compute_root_from_proof("shown", "proof").alias("folded_root"),
        )
        root_matches = col("folded_root") == col("root")
        return recomputed.withColumn("verified", root_matches.eqNullSafe(True))

    def audit(self, rows: DataFrame) -> DataFrame:
        """Return the keys where a full table differs from the manifest (empty if it matches).

        Proofs only show inclusion; this also detects missing and duplicated rows. Each key has
        `n_missing` (leaves without a row), `n_unknown` (rows without a leaf) and a `status` of
        `missing`, `unknown`, or `changed` if it has both. Null is a valid key, and each duplicate
        row needs its own leaf. Only keys and digests are shuffled.
        """
        key = column(self.shape.key).alias("key")
        leaf = self.shape.leaf().alias("leaf")
        return self._departures(rows.select(key, leaf))

    def compare(self, other: "Manifest") -> DataFrame:
        """Audit another manifest's table without reading it. Equal roots need no Spark job."""
        if (list(self.shape.fields), self.shape.key) != (
            list(other.shape.fields),
            other.shape.key,
        ):
            raise ValueError("Manifests of different fields or keys cannot be compared")
        diff_df = self._departures(other.leaves)
        is_same = self.root == other.root and self.shape.key in self.shape.fields
        return diff_df.limit(0) if is_same else diff_df

    def amended(self, rows: DataFrame, removed: DataFrame | None = None) -> "Manifest":
        """Apply upserts and deletes, returning the same manifest as a full rebuild would.

        `rows` replace all leaves with the same keys. Keys in `removed` are deleted unless they also
        appear in `rows`. Null is a valid key, and deleting an unknown key is a no-op. Only `rows`
        are hashed; all other rows reuse their stored digests.
        """
        null_safe_key = struct(column(self.shape.key).alias("key")).alias("boxed")
        key_dfs = (df.select(null_safe_key) for df in (rows, removed) if df)
        changed_keys = materialize(reduce(DataFrame.union, key_dfs).distinct())
        existing = self.leaves.withColumn("boxed", struct("key"))
        unchanged = salted_join(
            existing, changed_keys, ["boxed"], "left_anti", ["run", "slot"]
        )
        hashed = _hash_rows(rows, self.shape).union(
            unchanged.select("run.tree", "key", "leaf")
        )
        return _build_manifest_from_digests(hashed, self.shape)

    def save(self, path: str) -> None:
        """Write the manifest to a new folder. `root.json` is written last as the commit marker."""
        folder = Location(self.leaves.sparkSession, path)
        self.leaves.write.parquet((folder / "leaves").path)
        self.runs.write.parquet((folder / "runs").path)
        (folder / "root.json").create_text(
            json.dumps({"root": self.root, **asdict(self.shape)})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        folder = Location(spark, path)
        metadata = json.loads((folder / "root.json").read_text())
        tables = (
            spark.read.parquet((folder / name).path) for name in ("leaves", "runs")
        )
        return cls(metadata.pop("root"), TreeShape(**metadata), *tables)

    def _departures(self, actual: DataFrame) -> DataFrame:
        expected = self.leaves.select("key", "leaf", lit(-1).alias("surplus"))
        deltas = expected.union(actual.select("key", "leaf", lit(1)))
        surplus = col("surplus")
        n_missing = col("n_missing")
        n_unknown = col("n_unknown")
        status = when(n_unknown == 0, "missing").when(n_missing == 0, "unknown")
        return (
            deltas.groupBy("key", "leaf")
            .agg(F.sum(surplus).alias("surplus"))
            .filter(surplus != 0)
            .groupBy(col("key").alias(self.shape.key))
            .agg(
                F.sum(greatest(-surplus, lit(0))).alias("n_missing"),
                F.sum(greatest(surplus, lit(0))).alias("n_unknown"),
            )
            .withColumn("status", status.otherwise("changed"))
        )

    def _with_proofs(self, leaves_in_runs: DataFrame) -> DataFrame:
        proof = concat(_build_proof_step(col("slot")), col("steps"))
        return leaves_in_runs.withColumns(
            {"root": lit(self.root).cast("string"), "proof": proof}
        )


def build_manifest(rows: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Build a manifest, hashing each row once and deriving the trees and proofs from the digests.

    Leaves within a group are sorted by key (nulls first) and then by digest, and each duplicate row
    gets its own leaf. Groups are sorted bytewise, nulls first. While more than one node remains,
    each batch of up to `fanout` nodes gets a parent, even if the last batch has only one node. Null
    and empty fields hash differently, columns outside `shape.fields` are not hashed, and text is
    never truncated. An empty table has no root and no proofs.
    """
    return _build_manifest_from_digests(_hash_rows(rows, shape), shape)


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        column(proof),
        column(leaf),
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash a proof's sibling digests, concatenated level by level from left to right."""
    levels = transform(
        column(proof), lambda step: concat(step["before"], step["after"])
    )
    return sha2(array_join(levels, ""), 256)


def _hash_rows(rows: DataFrame, shape: TreeShape) -> DataFrame:
    return rows.select(
        struct(lit(False).alias("top"), column(shape.group).alias("group")).alias(
            "tree"
        ),
        column(shape.key).alias("key"),
        shape.leaf().alias("digest"),
    )


def _build_manifest_from_digests(hashed: DataFrame, shape: TreeShape) -> Manifest:
    # Add a unique tiebreaker so that numbering many duplicate rows can be split across tasks.
    hashed = hashed.withColumn("number", monotonically_increasing_id())
    order = ["key", "digest", "number"]
    leaves = materialize_and_cleanup(
        lambda: _assign_positions(materialize(hashed), ["tree"], order)
    )
    runs = materialize_and_cleanup(lambda: _build_run_proofs(leaves, shape.fanout))
    root = next((row.root for row in runs.select("root").take(1)), None)
    leaf_index = leaves.select(
        "key",
        col("digest").alias("leaf"),
        _parent_key(1, shape.fanout).alias("run"),
        (col("position") % shape.fanout).cast("int").alias("slot"),
    )
    return Manifest(root, shape, leaf_index, runs.drop("root"))


def _assign_positions(
    nodes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    numbered = sliced_window(
        nodes, keys, order, position=row_number(), next=lead(lit(True))
    )
    return numbered.select(
        *nodes.columns,
        (col("position") - 1).alias("position"),
        isnull("next").alias("is_last"),
    )


def _build_run_proofs(leaves: DataFrame, fanout: int) -> DataFrame:
    levels, subroots = _build_tree_levels(
        leaves.withColumn("node", _parent_key(0, 1)), fanout
    )
    ranked = _assign_positions(subroots.select("tree", "node", "digest"), [], ["tree"])
    null_group = when(lit(False), col("tree.group")).alias("group")
    top_leaves = ranked.withColumn("tree", struct(lit(True).alias("top"), null_group))
    top_levels, root = _build_tree_levels(top_leaves, fanout)

    child = col("child")
    is_subroot = col("tree.top") & ~child["node"]["tree"]["top"]
    pointers = (
        reduce(DataFrame.union, [*levels[1:], *top_levels])
        .select("*", posexplode("children").alias("slot", "child"))
        .select(
            child["node"].alias("node"),
            when(~(col("tree.top") & _is_only_node()), col("node")).alias("ancestor"),
            _build_proof_step(col("slot")).alias("steps"),
            when(is_subroot, child["digest"]).alias("subroot"),
        )
    )
    return (
        levels[0]
        .join(_pointer_jump_to_root(pointers, fanout), "node")
        .select(col("node").alias("run"), "digests", "is_hashed", "steps", "subroot")
        .withColumn("root", root.select("digest").scalar())
    )


def _build_tree_levels(
    nodes: DataFrame, fanout: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build the levels above the numbered nodes, and return them with the root of each tree.

    In a single-node tree, the parent reuses the node's digest and adds no proof step.
    """
    levels, roots = [], []
    for height in count(1):
        children = sort_array(collect_list(struct("position", "node", "digest")))
        parents = nodes.groupBy(_parent_key(height, fanout).alias("parent")).agg(
            children.alias("children"),
            bool_or("is_last").alias("is_last"),
            bool_or(~_is_only_node()).alias("is_hashed"),
        )
        digests = array_join("children.digest", "")
        parents = parents.select(
            col("parent").alias("node"),
            "parent.tree",
            "parent.position",
            "is_last",
            "is_hashed",
            "children",
            digests.alias("digests"),
            when(col("is_hashed"), sha2(digests, 256))
            .otherwise(digests)
            .alias("digest"),
        )
        level_roots, nodes = materialize_split(parents, _is_only_node())
        roots.append(level_roots or parents.limit(0))
        levels.append(roots[-1].union(nodes) if nodes else roots[-1])
        if nodes is None:
            return levels, reduce(DataFrame.union, roots)


def _pointer_jump_to_root(pointers: DataFrame, fanout: int) -> DataFrame:
    """Double the distance of each node's `ancestor` pointer until every node reaches the root.

    Ancestors near the root are hot join keys. To avoid skew, each ancestor is replicated once per
    salt and its descendants are spread across the replicas.
    """
    node, resolved = col("node"), pointers.limit(0)
    parent_hash = F.hash(node["tree"], _parent_position(node["position"], fanout))
    salt = pmod(parent_hash, lit(_SALTS_PER_PARTITION * shuffle_partitions(pointers)))
    while True:
        newly_resolved, pending = materialize_split(pointers, isnull("ancestor"))
        resolved = resolved.union(newly_resolved) if newly_resolved else resolved
        if pending is None:
            return resolved
        ancestor_state = struct("ancestor", "steps", "subroot").alias("above")
        ancestors = resolved.union(pending).select(
            node.alias("ancestor"), ancestor_state
        )
        salted = pending.withColumn("salt", salt)
        replicas = (
            salted.select("ancestor", "salt").distinct().join(ancestors, "ancestor")
        )
        pointers = salted.join(replicas, ["ancestor", "salt"]).select(
            "node",
            "above.ancestor",
            concat("steps", "above.steps").alias("steps"),
            coalesce("subroot", "above.subroot").alias("subroot"),
        )


def _parent_key(height: int, fanout: int) -> Column:
    position = _parent_position(col("position"), fanout).alias("position")
    return struct("tree", lit(height).alias("height"), position)


def _parent_position(position: Column, fanout: int) -> Column:
    return call_function("div", position, lit(fanout))


def _is_only_node() -> Column:
    return (col("position") == 0) & col("is_last")


def _build_proof_step(slot: Column) -> Column:
    """Return the siblings of the child at `slot` as a one-step proof (empty if not `is_hashed`)."""
    before = left("digests", slot * DIGEST_CHARS).alias("before")
    after = substr("digests", (slot + 1) * DIGEST_CHARS + 1).alias("after")
    return F.slice(array(struct(before, after)), 1, col("is_hashed").cast("int"))
