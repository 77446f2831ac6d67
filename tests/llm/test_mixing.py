import heapq
import math
import random
from collections import Counter

import pytest

from docferry.llm.mixing import (
    MixConfig,
    mix_sources,
    sample_mixed_documents,
    compute_shard_quotas,
    compute_source_targets,
)
from docferry.llm.queries import cyclic_weights
from tests.llm.support import TEXT_WITH_SOURCE_SCHEMA, generate_words, split_words
from tests.support import collect_as_map, create_df, get_executed_plan, collect_sorted

SOURCE_SCHEMA = "source string, source_size bigint, weight double"
WEIGHTS = {"hot": 1, "b": 2, "tiny": 3, None: 1, "unwanted": 0}
RECIPE = MixConfig(n_shards=4, block_words=10, min_blocks_per_shard=1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = (
        ["hot"] * 200
        + ["b"] * 60
        + ["tiny"] * 5
        + [None] * 50
        + ["unwanted", "unlisted"]
    )
    texts = [
        " \t".join(generate_words(rng, rng.randrange(60))) or None for _ in sources
    ]
    return [(n, *row) for n, row in enumerate(zip(texts, sources))]


def expected_target_sizes(sizes, weights):
    targets, remaining = {}, dict(weights)
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = [
            name
            for name in remaining
            if size_per_weight * remaining[name] > 3 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: size_per_weight * weight for name, weight in remaining.items()
            }
        targets |= {name: 3 * sizes[name] for name in capped if remaining.pop(name)}


def test_targets_and_quotas_match_iterative_reference(spark):
    rng = random.Random(9)
    sizes = {f"s{n:02}": rng.choice([0, 7, 90, 800, 9_000]) + n for n in range(25)}
    weights = {name: rng.choice([1.0, 2.0, 3.0]) for name in sizes}
    sources_df = create_df(
        spark, [(name, sizes[name], weights[name]) for name in sizes], SOURCE_SCHEMA
    )
    targets = collect_as_map(
        compute_source_targets(sources_df, RECIPE), "source", "target"
    )
    assert targets == pytest.approx(expected_target_sizes(sizes, weights))

    n_blocks = round(sum(targets.values()) / 10)
    block_counts = Counter()
    expected = []
    queue = sorted((-target, name) for name, target in targets.items() if target)
    for shard in range(4):
        while block_counts.total() < n_blocks * (shard + 1) // 4:
            _, name = heapq.heappop(queue)
            block_counts[name] += 1
            if block_counts[name] < math.ceil(3 * sizes[name] / 10):
                heapq.heappush(
                    queue, (-targets[name] / (2 * block_counts[name] + 1), name)
                )
        expected += [(name, shard, block_counts[name]) for name in sizes]
    quotas_df = compute_shard_quotas(compute_source_targets(sources_df, RECIPE), RECIPE)
    assert collect_sorted(quotas_df, "source", "shard", "seats") == sorted(
        expected, key=repr
    )


def test_spans_balance_shards_and_meet_targets(spark, rows, cluster_like):
    mixed_df = mix_sources(
        create_df(spark, rows, TEXT_WITH_SOURCE_SCHEMA), WEIGHTS, RECIPE
    )
    assert "Python" not in get_executed_plan(mixed_df)
    source_words = Counter()
    shard_words = Counter()
    targets = {}
    for row in mixed_df.collect():
        sample_counts = Counter(
            i for _, start, n in row.spans for i in range(start, start + n)
        )
        assert (
            row.size == len(split_words(row.text))
            and row.taken == sample_counts.total()
        )
        assert (
            set(sample_counts) <= set(range(row.size))
            and max(sample_counts.values(), default=0) <= 3
        )
        source_words[row.source] += row.taken
        targets[row.source] = row.target
        for span in row.spans:
            shard_words[span.shard] += span.n_words
    assert targets["unwanted"] == targets["unlisted"] == 0 < targets[None]
    assert all(
        abs(source_words[source] - target) <= 10 for source, target in targets.items()
    )
    assert (
        len(shard_words) == 4
        and max(shard_words.values()) - min(shard_words.values()) < 20
    )


def test_sampling_depends_on_seed_not_partitioning(spark, rows, cluster_like):
    docs = create_df(spark, rows, TEXT_WITH_SOURCE_SCHEMA)
    baseline = collect_sorted(sample_mixed_documents(docs, WEIGHTS))
    assert baseline == collect_sorted(
        sample_mixed_documents(docs.repartition(5, "text"), WEIGHTS)
    )
    assert baseline != collect_sorted(
        sample_mixed_documents(docs, WEIGHTS, MixConfig(seed=1))
    )
    row_counts = Counter(baseline)
    assert set(row_counts) <= set(rows)
    assert {row_counts[row] for row in rows if row[2] == "tiny" and row[1]} == {3}


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = create_df(
        spark,
        [(0, "", name) for name in ("b", None, "Z", "é", "a", "b")],
        TEXT_WITH_SOURCE_SCHEMA,
    )
    assert collect_as_map(cyclic_weights(docs), "source", "weight") == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


@pytest.mark.parametrize("other", [None, "some words"])
def test_source_without_words_is_not_sampled(spark, other):
    docs = create_df(
        spark,
        [(0, " ", "blank"), (1, None, "blank"), (2, other, "b")],
        TEXT_WITH_SOURCE_SCHEMA,
    )
    size = len(split_words(other))
    mixed_df = mix_sources(docs, {"blank": 1, "b": 1})
    assert collect_sorted(mixed_df, "doc_id", "target", "taken") == [
        (0, 0, 0),
        (1, 0, 0),
        (2, size, size),
    ]
