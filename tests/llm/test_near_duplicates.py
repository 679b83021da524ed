"""SimHash groups and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from llm.awkward import prose

from ledgerlens.llm import simhash
from ledgerlens.llm.buckets import meeting_blocks
from ledgerlens.llm.components import connected_components


def plain_components(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


@pytest.mark.parametrize("seed", range(3))
def test_components_match_plain_search(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    expected = plain_components({x for e in edges for x in e}, edges)
    frame = spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(frame, "a", "b").collect()}
    assert found == {n: r for n, r in expected.items() if n != r}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for i in range(30):
        words = prose("en", 400, i).split(" ")
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += [None, "", "One two", "one  TWO\n", "É é"]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    near = [(i, j) for i in prints for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = plain_components(prints, near)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicates(frame, 3, 3).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_thresholds_cover_the_distance():
    rng = np.random.default_rng(1)
    skewed = np.bincount(rng.integers(0, 3, 50_000), minlength=1 << 16)
    even = np.bincount(rng.integers(0, 1 << 16, 50_000), minlength=1 << 16)
    for histograms in ([even] * 4, [skewed, even, even, even]):
        thresholds = simhash.allocate_thresholds(histograms, 3)
        assert sum(t + 1 for t in thresholds) == 4
    assert thresholds[0] == -1


def test_blocks_of_a_large_bucket_bring_all_pairs_together(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 100)], "bucket long, item long")
    met = {}
    for r in meeting_blocks(rows, "bucket", "item", limit=8).collect():
        met.setdefault(r["block"], []).append(r["item"])
    pairs = {(a, b) for items in met.values() for a in items for b in items}
    assert pairs >= {(a, b) for a in range(50) for b in range(50) if a != b}
    assert max(map(len, met.values())) < 50 and 100 not in {a for a, _ in pairs}
