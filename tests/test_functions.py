"""Parsing expressions against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import normalize_postal_code, parse_dayfirst_date, parse_sales


def python_postal(text):
    if text is None:
        return None
    try:
        number = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not number.is_finite():
        return None
    digits = str(int(number))
    return digits.zfill(5) if not digits.startswith("-") else digits.rjust(5, "0")


def python_dayfirst(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    day, month, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


postal_text = st.one_of(
    st.none(), st.just(""), st.integers(0, 999999).map(str),
    st.integers(0, 99999).map(lambda n: f"{n}.0"), st.sampled_from(["abc", "12a", "1852.9", "007"]))
date_text = st.one_of(
    st.none(), st.just(""),
    st.builds(lambda d, m, y, pad: (f"{d:02d}/{m:02d}/{y}" if pad else f"{d}/{m}/{y}"),
              st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100), st.booleans()),
    st.sampled_from(["2019-03-04", " 8/11/2019", "8/11/19", "31/02/2019", "29/02/2020"]))


@settings(max_examples=30, deadline=None)
@given(st.lists(postal_text, min_size=1, max_size=40))
def test_postal_codes(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(normalize_postal_code(F.col("p"))).collect()]
    assert got == [python_postal(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_dayfirst_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_dayfirst_date(F.col("d"))).collect()]
    assert got == [python_dayfirst(v) for v in values]


def test_sales_text(spark):
    values = ["14.958", "0", "-546.35", "", None, "abc", "12345678.1234", "123456789.0"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_sales(F.col("s"))).collect()]
    assert got == [Decimal("14.9580"), Decimal("0.0000"), Decimal("-546.3500"), None, None, None,
                   Decimal("12345678.1234"), None]


def test_postal_code_fraction_is_cut_not_rounded(spark):
    rows = [("1852.9999999999", "01852"), ("1852.", "01852"), (".5", "00000"), ("1.852e3", "01852"), ("x1", None), ("", None)]
    frame = spark.createDataFrame(rows, "code string, want string")
    assert all(r[0] == r[1] for r in frame.select(normalize_postal_code(F.col("code")), "want").collect())
