"""Parse the export's text fields into typed values with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import schema

# A day-first date: day and month of one or two digits, four-digit year.
DAYFIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_dayfirst_date(text: Column) -> Column:
    """``D/M/YYYY`` text to a date; anything else, or an impossible date, is null."""
    return F.when(text.rlike(DAYFIRST_PATTERN),
                  F.try_to_date(text, "d/M/yyyy"))


def parse_sales(text: Column) -> Column:
    """Sales text to an exact ``decimal(12,4)``; null when missing, not a number or too large."""
    return text.try_cast(schema.SALES_TYPE)


def normalize_postal_code(text: Column) -> Column:
    """Number-like postal code to zero-padded text of at least five characters.

    The text is read as a decimal number and cut to its integer part, so
    ``1852.0`` gives ``01852``; longer codes are never shortened; null,
    empty or non-numeric text gives null.
    """
    # Plain digits are cut as text: a cast would round a long fraction up.
    plain = F.regexp_extract(text, r"^\s*([+-]?[0-9]*)\.?[0-9]*\s*$", 1)
    number = text.try_cast("decimal(38,9)")
    cut = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).cast("decimal(38,0)")
    digits = F.when(plain.rlike("[0-9]"), plain.try_cast("decimal(38,0)")).otherwise(cut)
    whole = F.when(number.isNotNull(), digits).cast("string")
    return F.lpad(whole, F.greatest(F.length(whole), F.lit(5)), "0")


def region_id_of(name: Column, region_map=schema.REGION_MAP) -> Column:
    """Exact region name to its fixed id; other text and null give null."""
    expr = None
    for rid, rname in region_map:
        cond = name == F.lit(rname)
        expr = F.when(cond, F.lit(rid)) if expr is None else expr.when(cond, F.lit(rid))
    return expr.cast("smallint")
