"""Find which columns of a table fix which others, to see how it splits into smaller tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that say where and when a line was exported, not what was sold.
EXPORT_ORIGIN = ("source_file", "extracted_at")
DEPENDENCY_COLUMNS = "determinant string, dependent string, exceptions bigint, mixed_values bigint"
# One batch of rows in so many is enough to rule out most dependencies.
FIRST_LOOK = 8
# Rows that a task compares at a time.
BLOCK_ROWS = 250_000

# Column numbers of the determinant, and of the dependent.
Candidate = tuple[tuple[int, ...], int]
# For each candidate, the fewest rows to remove until it holds, and its determinant values with several dependent ones.
Found = dict[Candidate, tuple[int, int]]


def _cells(columns: Iterable[int]) -> list[str]:
    return [f"c{i}" for i in sorted(columns)]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _disagreement_in_block(block: pa.Table, candidates: list[Candidate]) -> np.ndarray:
    """Exceptions and mixed values of each candidate among these rows alone."""
    numbers = {name: np.unique(block[name].to_numpy(), return_inverse=True)[1] for name in block.column_names}
    groups, found = {}, []
    for columns, dependent in candidates:
        if columns not in groups:
            group = np.zeros(block.num_rows, np.int64)
            for c in columns:
                group = np.unique(group * block.num_rows + numbers[f"c{c}"], return_inverse=True)[1]
            groups = {columns: group}
        pairs = np.sort(groups[columns] * block.num_rows + numbers[f"c{dependent}"])
        starts = _starts(pairs)
        values = _starts(pairs[starts] // block.num_rows)
        commonest = np.maximum.reduceat(np.diff(starts, append=len(pairs)), values)
        found.append((len(pairs) - commonest.sum(), (np.diff(values, append=len(starts)) > 1).sum()))
    return np.array(found)


def _disagreement_in_parts(rows: DataFrame, candidates: list[Candidate], whole: bool = False, every: int = 1) -> Found:
    """The disagreement within each part of the rows, summed up.

    Rows that disagree in a part do so in the whole table, so the exceptions are never too many. They are exact if
    no determinant value is in two parts. A part is a partition if ``whole``, else a block of one; of its
    batches, one in ``every`` is looked at.
    """
    if not candidates:
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting = np.zeros((len(candidates), 2), np.int64), []
        for i, batch in enumerate(batches):
            if i % every == 0 and batch.num_rows:
                waiting.append(batch)
            if not whole and sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
                total += _disagreement_in_block(pa.Table.from_batches(waiting), candidates)
                waiting = []
        if waiting:
            total += _disagreement_in_block(pa.Table.from_batches(waiting), candidates)
        yield pa.RecordBatch.from_pydict({"id": np.arange(len(candidates)), "exceptions": total[:, 0], "mixed": total[:, 1]})

    needed = _cells({c for columns, dependent in candidates for c in (*columns, dependent)})
    found = rows.select(needed).mapInArrow(count, "id bigint, exceptions bigint, mixed bigint") \
        .groupBy("id").agg(F.sum("exceptions").alias("exceptions"), F.sum("mixed").alias("mixed"))
    # One row for each candidate, however large the table is.
    return dict.fromkeys(candidates, (0, 0)) | {candidates[r["id"]]: (r["exceptions"], r["mixed"]) for r in found.collect()}


def _disagreement_by_value(rows: DataFrame, candidates: list[Candidate]) -> Found:
    """The disagreement in all rows, for determinant values that many rows share.

    Rows are counted per pair of values before they are shuffled, so such a value is no hot key.
    """
    if not candidates:
        return {}
    listed = ", ".join(f"struct({i} as id, xxhash64({', '.join(_cells(columns)) or 0}) as value, c{dependent} as other)"
                       for i, (columns, dependent) in enumerate(candidates))
    found = rows.select(F.expr(f"inline(array({listed}))")) \
        .groupBy("id", "value", "other").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("id", "value").agg((F.sum("n") - F.max("n")).alias("exceptions"), (F.count(F.lit(1)) > 1).alias("is_mixed")) \
        .groupBy("id").agg(F.sum("exceptions").alias("exceptions"), F.count_if("is_mixed").alias("mixed"))
    return dict.fromkeys(candidates, (0, 0)) | {candidates[r["id"]]: (r["exceptions"], r["mixed"]) for r in found.collect()}


def _disagreement(rows: DataFrame, candidates: list[Candidate], row_count: int) -> Found:
    """The disagreement in all rows.

    The rows are brought together by one column for all candidates that have it in their determinant, not for each
    of them. Rows with a value of this column that would fill a partition are counted by value instead.
    """
    found = _disagreement_by_value(rows, [c for c in candidates if not c[0]])
    left = [c for c in candidates if c[0]]
    by_column = defaultdict(list)
    while left:
        column = Counter(c for columns, _ in left for c in columns).most_common(1)[0][0]
        by_column[column] = [c for c in left if column in c[0]]
        left = [c for c in left if column not in c[0]]
    frequent = {}
    if by_column and row_count > BLOCK_ROWS:
        cells = _cells(by_column)
        frequent = rows.freqItems(cells, max(BLOCK_ROWS / row_count, 1e-4)).first().asDict()
    for column, those in by_column.items():
        cell, hot = f"c{column}", frequent.get(f"c{column}_freqItems", [])
        needed = rows.select(_cells({c for columns, dependent in those for c in (*columns, dependent)}))
        others = needed.where(~F.col(cell).isin(hot)).repartition(row_count // BLOCK_ROWS + 1, cell)
        parts = [_disagreement_in_parts(others, those, whole=True)]
        if hot:
            parts.append(_disagreement_by_value(needed.where(F.col(cell).isin(hot)), those))
        found |= {c: tuple(map(sum, zip(*(part[c] for part in parts)))) for c in those}
    return found


def discover_dependencies(table: DataFrame, max_columns: int = 2, max_pct: float = 1,
                          ignored: tuple[str, ...] = EXPORT_ORIGIN) -> DataFrame:
    """Sets of up to ``max_columns`` columns that fix another column in all but ``max_pct`` percent of the rows.

    ``exceptions`` is the fewest rows to remove until the dependency holds
    throughout, and ``mixed_values`` the number of determinant values that occur
    with several dependent ones. Null is a value like any other. A dependency is
    left out if it holds with fewer of its columns; no columns at all fix one
    that is nearly constant. Values are compared by 64-bit hashes.

    Small sets are tried first, and larger ones only where these fail. Exceptions
    within a part of the rows are exceptions of the whole, so most dependencies are ruled
    out where the rows lie, first on an eighth of them and then on all. Only for the few
    that are left, rows are shuffled. The table is read several times.
    """
    names = sorted((c for c in table.columns if c not in ignored), key=str.encode)
    rows = table.select([F.xxhash64(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    row_count = table.count()
    allowed = row_count * max_pct / 100
    holds: Found = {}

    def possible(found: Found) -> list[Candidate]:
        return [c for c, (exceptions, _) in found.items() if exceptions <= allowed]

    for size in range(max_columns + 1):
        smaller = [(set(columns), dependent) for columns, dependent in holds]
        candidates = [(columns, dependent) for columns in combinations(range(len(names)), size)
                      for dependent in range(len(names)) if dependent not in columns
                      and not any(other == dependent and part <= set(columns) for part, other in smaller)]
        for every in (FIRST_LOOK, 1):
            candidates = possible(_disagreement_in_parts(rows, candidates, every=every))
        found = _disagreement(rows, candidates, row_count)
        holds |= {c: found[c] for c in possible(found)}
    return table.sparkSession.createDataFrame(
        [(", ".join(names[i] for i in columns), names[dependent], *found) for (columns, dependent), found in holds.items()],
        DEPENDENCY_COLUMNS)
