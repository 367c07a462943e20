"""Lenient parsers agree with plain-Python statements of the same rules on generated
text, including signs, fractions, spaces, exponents and letters."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsflow.functions.parsing import iso_date, lenient_int, price_decimal

TEXT = st.lists(st.sampled_from(list("0123456789+-. e/aN")), max_size=14).map("".join)


def py_lenient_int(v):
    if v is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", v.strip(" "))
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def py_price(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"))
    return d if d < Decimal(10) ** 10 else None


def py_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=50))
def test_lenient_int_and_price(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(lenient_int(F.col("v")), price_decimal(F.col("v"))).collect()
    assert [r[0] for r in rows] == [py_lenient_int(v) for v in values]
    assert [r[1] for r in rows] == [py_price(v) for v in values]


DATES = st.builds(
    lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(DATES, min_size=50, max_size=50))
def test_iso_date(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(iso_date(F.col("v"))).collect()]
    assert got == [py_date(v) for v in values]
