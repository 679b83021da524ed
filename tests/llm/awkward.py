"""Made-up documents for the tests of corpus operators, with everything that tends to break them."""

from __future__ import annotations

import random

SYLLABLES = {"en": ["the", "ing", "wh", "sh", "and", "ou", "er"], "de": ["sch", "ung", "ein", "tz", "pf", "über", "ß"]}
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, Bits long, cuts string, score double, "
          "row_id long, paragraph string, key long, total double")


def prose(lang: str, words: int, seed: int) -> str:
    """Sentences of invented words."""
    rng, made = random.Random(f"{lang}{seed}"), []
    for i in range(words):
        made.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + ("." if rng.random() < 0.15 else ""))
    return " ".join(made)


def row(doc_id: int | None, text: str | None, lang: str | None = "en") -> tuple:
    return (doc_id, text, lang, "made up", None if text is None else len(text), 1, "x", 0.5, 2, "y", 3, 1.5)


def documents() -> list[tuple]:
    rows = [row(i, prose("en" if i % 2 else "de", 60, i), "en" if i % 2 else "de") for i in range(40)]
    rows += [row(100, None), row(101, ""), row(102, " \n\t "), row(103, "123 %%%"), row(104, "x", None)]
    rows += [row(105, prose("en", 30_000, 999)), row(106, "ha " * 20_000), row(107, "日本語 \x00\x01 🎉 é")]
    rows += [row(108, rows[1][1])] + [row(109, prose("en", 60, 200))] * 2 + [row(None, prose("en", 60, 201)), row(None, None)]
    return rows
