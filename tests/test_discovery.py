"""Dependencies between columns against a plain count over all column sets."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from ledgerlens.plans import discovery
from ledgerlens.plans.discovery import EXPORT_ORIGIN, discover_dependencies


def plain_search(rows, names, max_columns, max_pct):
    """Every minimal dependency, by grouping the numbered values of the rows for every column set."""
    numbers = {c: np.array([*map({v: i for i, v in enumerate({r[c] for r in rows})}.get, (r[c] for r in rows))]) for c in names}
    holds = {}
    for size in range(max_columns + 1):
        level = {}
        for columns in combinations(sorted(names), size):
            group = np.zeros(len(rows), np.int64)
            for c in columns:
                group = group * len(rows) + numbers[c]
            group = np.unique(group, return_inverse=True)[1]
            for dependent in set(names) - set(columns):
                if any(other == dependent and set(part) <= set(columns) for part, other in holds):
                    continue
                pairs, counts = np.unique(group * len(rows) + numbers[dependent], return_counts=True)
                commonest = np.zeros(group.max() + 1, np.int64)
                np.maximum.at(commonest, pairs // len(rows), counts)
                exceptions = len(rows) - int(commonest.sum())
                if exceptions * 100 <= max_pct * len(rows):
                    level[columns, dependent] = exceptions, int((np.bincount(pairs // len(rows)) > 1).sum())
        holds |= level
    return {(", ".join(columns), dependent, *found) for (columns, dependent), found in holds.items()}


def test_planted_dependency_is_found_with_its_exceptions(spark):
    # Made up: a shelf and a slot fix the colour but for two rows; null is a shelf of its own.
    rows = [(i, [None, "a", "b", ""][i % 4], i // 4 % 5, "same", f"{i % 4}{i // 4 % 5}") for i in range(400)]
    rows[7], rows[300] = (*rows[7][:4], "odd"), (*rows[300][:4], None)
    table = spark.createDataFrame(rows, "`line no` int, shelf string, slot int, site string, colour string")
    found = {tuple(r) for r in discover_dependencies(table).collect()}
    assert ("shelf, slot", "colour", 2, 2) in found and ("", "site", 0, 0) in found
    assert found == plain_search([r.asDict() for r in table.collect()], table.columns, 2, 1)


def test_no_rows_contradict_nothing(spark):
    table = spark.createDataFrame([], "a int, b string")
    assert {tuple(r) for r in discover_dependencies(table).collect()} == {("", "a", 0, 0), ("", "b", 0, 0)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_export_columns_match_a_plain_search(spark, data_root, tables):
    export = spark.read.parquet(f"{data_root}/{tables}/order_export.parquet")
    names = [c for c in export.columns if c not in EXPORT_ORIGIN]
    rows = [r.asDict() for r in export.select(names).collect()]
    found = [tuple(r) for r in discover_dependencies(export).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(rows, names, 2, 1)


def test_rows_are_shuffled_only_for_dependencies_that_nearly_hold(spark, monkeypatch):
    # Made up: half of the lines are one guest's, so that value is counted apart; two lines have another town.
    rows = [(i, 0 if i % 2 else i // 8, i % 3, i % 7, f"town {0 if i % 2 else i // 8}") for i in range(4000)]
    rows[1], rows[8] = (*rows[1][:4], "odd"), (*rows[8][:4], None)
    table = spark.createDataFrame(rows, "line int, customer int, mode int, colour int, town string")
    shuffled, count = [], discovery._disagreement

    def recorded(rows, candidates, *rest):
        shuffled.extend(candidates)
        return count(rows, candidates, *rest)

    monkeypatch.setattr(discovery, "_disagreement", recorded)
    monkeypatch.setattr(discovery, "BLOCK_ROWS", 500)
    found = {tuple(r) for r in discover_dependencies(table).collect()}
    assert ("customer", "town", 2, 2) in found
    assert found == plain_search([r.asDict() for r in table.collect()], table.columns, 2, 1)
    assert len(shuffled) <= len(found) + 2
