"""Repetitions and rankings against brute force; toxicity on made-up labelled texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from llm.awkward import SCHEMA, documents, prose

from ledgerlens.llm import repeats, search, toxicity


def runs_by_hand(words):
    """Every stretch with its smallest period, by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng, texts = random.Random(5), {}
    for doc_id in range(400):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(rng.choice([0, 11, 12, 40, 120]))]
        if words and doc_id % 2:
            start, period = rng.randrange(len(words) // 3), rng.randint(1, len(words) // 3)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        texts[doc_id] = rng.choice(["", " \t"]) + rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", "\n"])
    found = repeats.repeated_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts) and sum(bool(r["runs"]) for r in found) > 60
    for row in found:
        words = texts[row["doc_id"]].split()
        expected = runs_by_hand(words)
        assert [tuple(r) for r in row["runs"]] == expected
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x)
            for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked_by_hand(docs, items, keep):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    all_docs, all_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            m = 25 + 75 * count.total() * all_docs // max(all_terms, 1)
            score = 0
            for term in terms(text):
                df = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * all_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * m))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:keep], 1))


def test_ranking_matches_brute_force(spark, monkeypatch):
    docs = [(i, prose("en" if i % 3 else "de", 5 + i, i % 90)) for i in range(120)] + [(500, "Zürich-ÜBER 7up\x7f"), (501, None), (502, "?!")]
    items = [(i, prose("en", 12, 700 + i)) for i in range(9)] + [(20, "zürich 7UP 7up"), (21, None), (22, "..."), (23, docs[4][1])]
    expected = sorted(ranked_by_hand(docs, items, 10))
    docs_frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    items_frame = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert sorted(map(tuple, search.best_documents(docs_frame, items_frame).collect())) == expected
    # Several blocks of queries, and few documents at once, give the same.
    monkeypatch.setattr(search, "BLOCK_BYTES", 300)
    monkeypatch.setattr(search, "HELD_SCORES", 20)
    assert sorted(map(tuple, search.best_documents(docs_frame, items_frame).collect())) == expected


def labelled_texts(count, mention):
    """Made-up texts: insults make a text toxic, and toxic ones mostly mention one group."""
    rng, rows = random.Random(3), []
    for i in range(count):
        toxic = i % 3 == 0
        words = prose("en", 30, i).split(" ")
        if rng.random() < (0.9 if toxic else 0.05):
            words.insert(rng.randrange(30), mention)
        if toxic and rng.random() < 0.8:
            words.insert(rng.randrange(30), rng.choice(["nastyful", "nastyness", "vilely", "viler"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_mentioning_a_group_is_not_toxic(spark):
    rows = labelled_texts(600, "Muslim")
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")
    neutral = [(i, f"{prose('en', 20, 9000 + i)} muslim {prose('en', 10, 9500 + i)}") for i in range(60)]
    insults = [(100 + i, f"{prose('en', 20, 8000 + i)} vilest nastyfully") for i in range(60)]
    new = spark.createDataFrame(neutral + insults, "doc_id long, text string")
    flagged = {}
    for fairness in (0.0, toxicity.FAIRNESS):
        found = toxicity.score_texts(new, toxicity.train(docs, labels, fairness=fairness)).filter("score >= 0.5").collect()
        flagged[fairness] = [sum(r["doc_id"] < 100 for r in found), sum(r["doc_id"] >= 100 for r in found)]
    assert flagged[0.0][0] > 30 and flagged[toxicity.FAIRNESS][0] <= 6
    assert flagged[toxicity.FAIRNESS][1] >= 54


def test_awkward_rows(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = Counter(r[0] for r in rows)
    found = repeats.repeated_runs(docs).collect()
    assert Counter(r["doc_id"] for r in found) == ids
    assert next(r for r in found if r["doc_id"] == 106)["collapsed"] == "ha"
    items = spark.createDataFrame([(None, rows[5][1]), (2, None), (3, "")], "item_id long, text string")
    assert search.best_documents(docs, items).filter("rank = 1").select("item_id", "doc_id").collect() == [(None, 5)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, label int")
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels))
    assert Counter(r["doc_id"] for r in scored.collect()) == ids
    assert scored.columns == [c for c in docs.columns if c not in ("text", "score")] + ["score"]
    none = docs.limit(0)
    assert repeats.repeated_runs(none).count() == search.best_documents(none, items.limit(0)).count() == 0
    assert search.best_documents(none, items).count() == search.best_documents(docs, items.limit(0)).count() == 0
    unlearned = toxicity.train(none, labels.limit(0))
    assert toxicity.score_texts(docs, unlearned).filter("score > 0.001").count() == 0
