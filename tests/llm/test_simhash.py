"""Near-duplicate groups by SimHash against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from wifiq.llm import simhash
from wifiq.llm.components import connected_components, star_edges


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], linked) -> dict[int, int]:
    """Smallest reachable node of each, by walking the graph."""
    root = {}
    for n in sorted(nodes):
        stack = [n]
        while stack:
            x = stack.pop()
            if x not in root:
                root[x] = n
                stack += [y for y in nodes if y not in root and linked(x, y)]
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(rng.randrange(0, 400))) for _ in range(60)]
    texts += [" ".join(t.split()[:-1] + ["new"]) for t in texts[:40]] + [t.upper() for t in texts[:5]] + [None, "", " \t", "one", "One two", "É é"]
    prints = [plain_fingerprint(t) for t in texts]
    expected = groups(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r["print"] % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_trie_join_finds_every_close_pair(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 100)
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 50, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds] + [seeds ^ np.uint64(1 << a | 1 << b) for a, b in rng.integers(0, 64, (8, 2)).tolist()]))
    close = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    found = [(i, j) for u, v in simhash.close_pairs(prints, None, 2) for i, j in zip(u.tolist(), v.tolist())]
    assert len(found) == len(set(found)) and {tuple(sorted(x)) for x in found} == close
    across = {(i, j) for u, v in simhash.close_pairs(prints[:200], prints[200:], 2) for i, j in zip(u.tolist(), (v + 200).tolist())}
    assert across == {(i, j) for i, j in close if i < 200 <= j}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "u long, v long")).collect() == []


def test_star_edges_keep_the_components():
    node, root = star_edges(7, np.array([6, 5, 2, 1]), np.array([5, 2, 6, 3]))
    assert dict(zip(node.tolist(), root.tolist())) == {5: 2, 6: 2, 3: 1}


def test_table_without_rows(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
