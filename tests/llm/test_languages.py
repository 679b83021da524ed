"""Language filters on invented languages."""

from __future__ import annotations

from llm.awkward import prose

from ledgerlens.llm import langid


def test_held_out_texts_are_recognized(spark):
    rows = [(i, prose("en" if i % 3 else "de", 5 + i % 50, i), "en" if i % 3 else "de") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in langid.identify_languages(docs).collect()}
    held_out = [r for r in rows if found[r[0]]["held_out"]]
    assert 50 < len(held_out) < 150
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in held_out) > 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_only_text_decides(spark):
    rows = [(i, prose("en", 40, i), "en") for i in range(20)] + [(50, prose("de", 40, 1), "de"), (51, prose("de", 40, 2), "de")]
    filters = langid.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, prose("de", 30, 9), "en"), (2, "?! 12", "en"), (3, None, "de"), (4, "жжж", "de")]
    found = langid.predict_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), filters)
    assert [(r["lang_pred"], r["score"] > 0) for r in found.orderBy("doc_id").collect()] == [
        ("de", True), ("und", False), ("und", False), ("en", False)]


def test_texts_in_unknown_languages_are_dropped(spark):
    known = [(i, prose("en" if i % 3 else "de", 5 + i % 50, i), "en" if i % 3 else "de") for i in range(400)]
    known += [(500 + i, prose("de", 30, 900 + i), None) for i in range(5)]
    unknown = [(600, "Кошка спит на крыше дома", None), (601, "Kissa nukkuu talon katolla ja koira juoksee", None),
               (602, "?! 12", None), (603, None, None)]
    docs = spark.createDataFrame(known + unknown, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in langid.keep_identified(docs).collect()} == {r[0] for r in known}


def test_more_languages_than_bits_in_a_word(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{i}": (letters[i % 26] + letters[i // 26] + letters[(7 * i) % 26] + letters[(i + 3) % 26]) * 3
             for i in range(70)}
    docs = spark.createDataFrame([(f"{w} " * 20, lang) for lang, w in words.items()], "text string, lang string") \
        .selectExpr("monotonically_increasing_id() as doc_id", "text", "lang")
    filters = langid.learn_languages(docs)
    assert len(filters.languages) == 70 and len(filters.planes) == 2
    found = langid.predict_languages(docs, filters, docs["lang"]).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
