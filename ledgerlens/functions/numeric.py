"""Exact decimal arithmetic helpers.

Decimal ``round`` in Spark rounds half away from zero, the rule every KPI
uses. Divisions use ``try_divide`` so a zero divisor gives null instead of
an error under ANSI mode. Literals are integers so decimals never turn into
doubles.

Operands are narrowed to ``decimal(24,4)`` before dividing. Sums of sums
widen to ``decimal(38,4)``, and a quotient of two such values keeps only 6
decimals, so rounding it again to 2 or 3 places could round twice. With
narrowed operands the quotient keeps at least 14 decimals. Every amount the
jobs divide carries at most 4 decimals and stays far below 10^20; a larger
value fails loudly under ANSI mode rather than rounding wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERAND = "decimal(24,4)"


def exact_quotient(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast(OPERAND), denominator.cast(OPERAND))


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded; null when the divisor is zero or null."""
    return F.round(exact_quotient(numerator, denominator), places)


def percent(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded; null when ``whole`` is zero or null."""
    return F.round(exact_quotient(F.lit(100) * part, whole), places)


def growth_percent(current: Column, previous: Column, places: int = 2) -> Column:
    """``100 * (current - previous) / previous``; null when previous is zero or null."""
    return F.round(exact_quotient(F.lit(100) * (current - previous), previous), places)
