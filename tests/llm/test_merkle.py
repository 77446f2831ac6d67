"""Test manifests and proofs against a single-machine reference Merkle tree."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from docferry.llm import merkle
from docferry.llm.merkle import Manifest, TreeShape, build_manifest, proof_digest
from tests.llm.support import create_edge_case_documents
from tests.support import to_multiset, create_df, get_executed_plan, collect_sorted

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(
    digests: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each digest's proof: its left and right siblings at every level."""
    proofs, indices = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        groups = [digests[i : i + fanout] for i in range(0, len(digests), fanout)]
        for proof, index in zip(proofs, indices):
            group, offset = groups[index // fanout], index % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        digests, indices = [sha256_hex(*group) for group in groups], [
            index // fanout for index in indices
        ]
    return digests[0], proofs


def expected_proofs(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for each row. Rows must start with id and source."""

    def sort_key(row: tuple) -> tuple:
        source_key = row[1] is not None, (row[1] or "").encode()
        return source_key, row[0] is not None, row[0] or 0, leaf_of(row)

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, tuple(proof + subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def collect_proofs(manifest: Manifest) -> list[tuple]:
    return [
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]


def generate_rows(sizes: dict) -> list[tuple]:
    rng = random.Random(1)
    ids = iter(rng.sample(range(-50, 10_000), sum(sizes.values())))
    return [
        (
            next(ids),
            source,
            rng.choice(["en", None, ""]),
            n,
            rng.choice([None, "", "É 1:", "-"]),
        )
        for source, size in sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [
        ({"a": 1}, 16),
        ({None: 17}, 16),
        ({"hot": 257, None: 1, "": 16, "é": 2, "￿": 1, "\U0001f600": 33, "Z": 1}, 16),
        ({f"s{n}": n % 4 + 1 for n in range(10)}, 3),
    ],
)
def test_proofs_match_reference_tree(spark, cluster_like, sizes, fanout):
    rows = generate_rows(sizes)
    manifest = build_manifest(create_df(spark, rows, SCHEMA), TreeShape(fanout=fanout))
    assert to_multiset(collect_proofs(manifest)) == to_multiset(
        expected_proofs(rows, fanout)
    )


def test_pointer_jumping_takes_logarithmic_rounds(spark, monkeypatch):
    ancestor_writes = []
    original_split = merkle.materialize_split

    def spy_split(df, condition):
        ancestor_writes.append("ancestor" in df.columns)
        return original_split(df, condition)

    monkeypatch.setattr(merkle, "materialize_split", spy_split)
    rows = generate_rows({"a": 256})
    actual = collect_proofs(
        build_manifest(create_df(spark, rows, SCHEMA), TreeShape(fanout=2))
    )
    assert to_multiset(actual) == to_multiset(expected_proofs(rows, 2))
    assert sum(ancestor_writes) == 1 + 3


def test_edge_case_rows_have_valid_proofs(spark):
    docs = create_edge_case_documents(spark)
    shape = TreeShape(["doc_id", "source", "text"])
    rows = [(row.doc_id, row.source, row.text) for row in docs.collect()]
    manifest = build_manifest(docs, shape)
    assert to_multiset(collect_proofs(manifest)) == to_multiset(expected_proofs(rows))
    assert collect_sorted(manifest.verify(docs), "verified") == [(True,)] * len(rows)


def test_saved_manifest_detects_changed_and_unknown_rows(spark, target):
    rows = [(n, "s", "en", 1, "Text") for n in range(20)]
    build_manifest(create_df(spark, rows, SCHEMA)).save(target)
    rows_to_verify = [
        rows[0],
        (1, "s", "en", 1, "text"),
        (2, "t", "en", 1, "Text"),
        (99, *rows[0][1:]),
    ]
    result_df = Manifest.load(spark, target).verify(
        create_df(spark, rows_to_verify, SCHEMA)
    )
    result_df = result_df.withColumn("has_proof", proof_digest("proof").isNotNull())
    assert collect_sorted(result_df, "doc_id", "verified", "has_proof") == [
        (0, True, True),
        (1, False, True),
        (2, False, True),
        (99, False, False),
    ]


def test_audit_detects_missing_and_duplicate_rows_that_proofs_cannot(
    spark, cluster_like, target
):
    rows = [(n, "s", "en", 1, "Text") for n in (0, 1, 2, 3, 4, 4, None)]
    build_manifest(create_df(spark, rows, SCHEMA)).save(target)
    manifest = Manifest.load(spark, target)
    assert manifest.audit(create_df(spark, rows[::-1], SCHEMA)).collect() == []
    assert "parquet" not in get_executed_plan(manifest.compare(manifest))

    changed_row = (3, "s", "en", 1, "text")
    unknown_row = (9, "s", "en", 1, None)
    modified_df = create_df(
        spark, [rows[0], rows[2], rows[2], changed_row, rows[4], unknown_row], SCHEMA
    )
    expected = [
        (1, 1, 0, "missing"),
        (2, 0, 1, "unknown"),
        (3, 1, 1, "changed"),
        (4, 1, 0, "missing"),
        (9, 0, 1, "unknown"),
        (None, 1, 0, "missing"),
    ]
    assert collect_sorted(manifest.audit(modified_df)) == expected
    assert collect_sorted(manifest.compare(build_manifest(modified_df))) == expected
    assert sum(
        row.n_missing for row in manifest.audit(modified_df.limit(0)).collect()
    ) == len(rows)
    with pytest.raises(ValueError, match="different fields"):
        manifest.compare(manifest._replace(shape=TreeShape(["text"])))


def test_hashes_20_mb_text_without_truncation(spark):
    text = concat(repeat(lit("word "), 4_000_000), lit("end")).alias("text")
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit("s").alias("source"), text
    )
    root = build_manifest(docs, TreeShape(["text"])).root
    assert root == leaf_of(("word " * 4_000_000 + "end",))


def test_empty_table_has_no_root_or_proofs(spark):
    manifest = build_manifest(create_df(spark, [], SCHEMA))
    assert manifest.root is None and manifest.proofs().collect() == []
    unknown_df = create_df(spark, [(1, "s", "en", 1, "x")], SCHEMA)
    assert collect_sorted(manifest.verify(unknown_df), "verified") == [(False,)]


def test_amended_manifest_matches_full_rebuild(spark):
    schema = "doc_id int, source string, text string"
    shape = TreeShape(("doc_id", "text"))
    unchanged_rows = [(1, "a", "x"), (1, "a", "x"), (2, None, None)]
    stale_rows = [(None, "a", "x"), (3, "b", "x"), (3, "b", "y"), (4, "c", "")]
    upserted_rows = [(None, "a", "z"), (3, "a", "x"), (5, "d", "x")]
    original = build_manifest(
        create_df(spark, unchanged_rows + stale_rows, schema), shape
    )
    deleted_ids_df = create_df(spark, [(4,), (5,), (9,)], "doc_id int")
    amended = original.amended(create_df(spark, upserted_rows, schema), deleted_ids_df)
    rebuilt = build_manifest(
        create_df(spark, unchanged_rows + upserted_rows, schema), shape
    )
    assert amended.root == rebuilt.root != original.root
    assert collect_sorted(amended.proofs()) == collect_sorted(rebuilt.proofs())
