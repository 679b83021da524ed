"""Benchmark passages and repeated passages planted in invented documents."""

from __future__ import annotations

import time
from collections import Counter

import numpy as np
from llm.awkward import prose

from ledgerlens.llm import decontaminate, passages
from ledgerlens.llm.buckets import linked_roots


def similarity(words, item):
    """Best weighted 5-word shingle similarity of any window of the item's length."""
    def shingles(x):
        return [tuple(x[i:i + 5]) for i in range(len(x) - 4)]

    own, best = Counter(shingles(item)), 0.0
    text = shingles(words)
    for start in range(max(1, len(text) - own.total() + 1)):
        window = Counter(text[start:start + own.total()])
        common = (own & window).total()
        best = max(best, common / (own.total() + window.total() - common))
    return best


def test_benchmark_passages_match_brute_force(spark):
    items = {i: prose("en", 12 + 5 * i, 1000 + i) for i in range(12)}
    texts = {}
    for i in range(120):
        before, item, after = prose("en", i % 30, i), items[i % 12].split(" "), prose("en", 20, 500 + i)
        # From no change at all to so many that the passage is another.
        for k in range(i % 5):
            item[(3 + 7 * k) % len(item)] = "other"
        texts[i] = " ".join([before, *item[i % 4:], after]).upper() if i % 2 else " ".join([before, *item, after])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontaminate.benchmark_passages(
        docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    expected = {(d, i): s for d, t in texts.items() for i, x in items.items()
                if (s := similarity(t.lower().split(), x.lower().split())) >= 0.8}
    assert 30 < len(expected) < 120
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found} == {
        k: round(s, 9) for k, s in expected.items()}
    for r in found:
        passage = texts[r["doc_id"]][r["start"]:r["start"] + r["length"]].lower().split()
        assert similarity(passage, items[r["item_id"]].lower().split()) == r["similarity"]


def test_repeated_passages_are_cut_from_all_but_the_first(spark):
    shared = [prose("en", 60, 2000 + i) for i in range(10)]
    clean = {i: prose("en", 80, i) for i in range(60)}
    texts = {i: f"{t[:200]}\n{t[200:]}" for i, t in clean.items()}
    for i in range(30):
        # In the middle of a line, where nothing but the words marks the passage.
        texts[100 + i] = f"{prose('en', 30 + i, 300 + i)} {shared[i % 10]} {prose('en', 30, 400 + i)}"
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    found = passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == set(range(100, 130))
    assert {r["doc_id"] for r in found if r["removed"]} == set(range(110, 130))
    assert all((i, 100 + i % 10) in {(r["doc_id"], r["first_doc_id"]) for r in found} for i in range(100, 130))
    left = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert all(left[i]["text"] == texts[i] for i in [*clean, *range(100, 110)])
    assert all(len(left[i]["text"]) < len(texts[i]) - 100 for i in range(110, 130))
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())


def test_near_copies_of_a_paragraph_share_a_group(spark):
    words = prose("en", 120, 7).replace(".", "").split(" ")
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(["first", *words]), prose("en", 120, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edges = passages.similar_paragraphs(docs).collect()
    ids = passages._places(docs).groupBy("paragraph").count().filter("count = 1").collect()
    assert edges and {r["paragraph"] for r in ids} & {r["a"] for r in edges}
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} == {0, 1, 2}


def test_passages_with_changed_words_are_found(spark):
    texts, edited = {}, {}
    for i in range(60):
        size = 60 if i % 2 else 100
        words = prose("en", size, 3000 + i).split(" ")
        changed = list(words)
        for at in [30] if i % 2 else [30, 70]:
            changed[at] = "changed"
        for doc_id, passage in ((i, words), (100 + i, changed)):
            # Half of them inside a line, the others on a line of their own.
            gap = " " if i % 4 < 2 else "\n"
            texts[doc_id] = gap.join([prose("en", 30, 4000 + doc_id), " ".join(passage), prose("en", 30, 5000 + doc_id)])
        edited[100 + i] = " ".join(changed)
    # Too short for a window: the last word of a line is another.
    line = " ".join(f"word{k}" for k in range(30))
    texts |= {200: f"{prose('en', 30, 1)}\n{line} one", 201: f"{prose('en', 30, 2)}\n{line} two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = [r for r in passages.repeated_passages(docs).collect() if r["removed"]]
    assert all(r["first_doc_id"] == r["doc_id"] - (100 if r["doc_id"] < 200 else 1) for r in found)
    assert 201 in {r["doc_id"] for r in found}
    changes = {r["doc_id"] for r in found if "changed" in texts[r["doc_id"]][r["start"]:r["start"] + r["length"]]}
    assert len(changes) >= 0.95 * len(edited)
    for doc_id, passage in edited.items():
        removed = [w for r in found if r["doc_id"] == doc_id
                   for w in texts[doc_id][r["start"]:r["start"] + r["length"]].split()]
        # A window may reach past the passage as far as it stays a near copy.
        assert len(removed) <= len(passage.split()) + 10


def test_bands_find_similar_pairs_often_enough():
    bands = passages.band_count(0.8, 2, 0.98)
    assert 1 - (1 - 0.8 ** 2) ** bands >= 0.98 > 1 - (1 - 0.8 ** 2) ** (bands - 1)


def test_lines_alike_in_common_words_only_are_not_compared_with_each_other():
    random = np.random.default_rng(3)
    lines = 8000
    shingles = random.integers(10, 1 << 30, (lines, 40)).astype(np.int32)
    shingles[:, :4] = range(4)
    shingles[1::1000, :36] = shingles[::1000, :36]
    began = time.perf_counter()
    roots = linked_roots(lines, passages._similar_to(shingles.ravel(), np.arange(lines + 1) * 40))
    assert time.perf_counter() - began < 10
    assert np.flatnonzero(roots != np.arange(lines)).tolist() == list(range(1, lines, 1000))
