import random
from collections import deque

from docferry.operators import links
from docferry.operators.links import fetch_linked_documents, resolve_link_chains
from docferry.plans.scratch import materialize_split
from tests.support import collect_as_map, documents, collect_sorted


def count_passes(monkeypatch) -> list:
    passes = []

    def record_call(*args):
        passes.append(args)
        return materialize_split(*args)

    monkeypatch.setattr(links, "materialize_split", record_call)
    return passes


def test_long_chains_resolve_in_few_passes(spark, monkeypatch):
    passes = count_passes(monkeypatch)
    chain = {f"c{n}": {"parent": f"c{n + 1}"} for n in range(300)} | {"c300": {}}
    cycle = {f"r{n}": {"parent": f"r{(n + 1) % 77}"} for n in range(77)}
    edge_cases = {
        "into ring": {"parent": "r5"},
        "off": {"parent": "end"},
        "end": {"parent": "nowhere"},
    }
    resolved_df = resolve_link_chains(
        documents(spark, chain | cycle | edge_cases), "all", "parent"
    )
    assert {uri: rest for uri, *rest in collect_sorted(resolved_df)} == (
        {f"c{n}": ["root", "c300", 300 - n] for n in range(301)}
        | {uri: ["loop", None, None] for uri in [*cycle, "into ring"]}
        | {"off": ["broken", "end", 1], "end": ["broken", "end", 0]}
    )
    assert len(passes) <= 12


def test_hop_counts_match_breadth_first_search(spark, monkeypatch):
    passes = count_passes(monkeypatch)
    rng = random.Random(3)
    bodies = {f"d{n}": {rng.choice("ab"): f"d{n + 1}"} for n in range(400)}
    for n in rng.sample(range(400), 12):
        bodies[f"d{n}"] = {
            "a": f"d{n + 1}",
            "b": f"d{max(0, n + rng.randint(-40, 15))}",
        }
    seed_docs = documents(spark, {"s": {"b": "d0"}, "alone": "not json"}, "start")

    hops, queue = {"d0": 1}, deque(["d0"])
    while queue:
        uri = queue.popleft()
        for neighbor in bodies[uri].values():
            if neighbor in bodies and neighbor not in hops:
                hops[neighbor] = hops[uri] + 1
                queue.append(neighbor)

    fetched_df = fetch_linked_documents(
        documents(spark, bodies).union(seed_docs), "start", ["a", "b"]
    )
    assert collect_as_map(fetched_df, "uri", "n_hops") == hops | {"s": 0, "alone": 0}
    assert len(passes) < max(hops.values()) / 5


def test_long_chain_with_hub_links_is_traversed_in_few_passes(spark, monkeypatch):
    passes, original_improved = [], links._improved
    monkeypatch.setattr(
        links, "_improved", lambda *args: passes.append(1) or original_improved(*args)
    )
    chain = {f"d{n}": {"parent": f"d{n + 1}", "vendor": "/hub"} for n in range(1_000)}
    docs = documents(spark, chain | {"d1000": {}, "/hub": {"parent": "/hub"}})
    seed_docs = documents(spark, {"s": {"parent": "d0"}}, "start")
    fetched_df = fetch_linked_documents(
        docs.union(seed_docs), "start", ["parent", "vendor"]
    )
    expected = {f"d{n}": n + 1 for n in range(1_001)} | {"s": 0, "/hub": 2}
    assert collect_as_map(fetched_df, "uri", "n_hops") == expected
    assert len(passes) <= 12


def test_documents_without_links(spark):
    docs = documents(spark, {"a": {}})
    assert collect_sorted(resolve_link_chains(docs, "all", "parent")) == [
        ("a", "root", "a", 0)
    ]
    assert collect_sorted(fetch_linked_documents(docs, "other", ["parent"])) == []
