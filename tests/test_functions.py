"""Edge cases of the column functions, evaluated with ANSI mode both on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partsflow.functions.fields import prefix_before, range_bounds, split_address
from partsflow.functions.parsing import float32, iso_date, lenient_int, price_decimal
from partsflow.functions.text import curate_text


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _eval(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select(*[e(F.col("v")) for e in exprs]).collect()]


ADDRESSES = [
    ("Callejón 5\nSan José, MÉX 00123", ("00123", "MEX", "Callejon 5San Jose")),
    ("Vía 7 Edif. 2 , Depto. 3\nPeña, Q. ROO 01234-5678", ("01234-5678", "Q. ROO", "Via 7 Edif. 2   Depto. 3Peña")),
    ("Sin coma 12345", ("12345", "Sin coma", "")),
    ("Calle Única 1, 04500", ("04500", "", "Calle Unica 1")),
    ("Calle 1,", ("", "", "Calle 1")),
    ("Calle 1, OAX  68000", ("68000", "OAX ", "Calle 1")),
    ("", ("", "", "")),
    (None, (None, "", "")),
]


def test_split_address(spark, ansi):
    parts = [lambda c, i=i: split_address(curate_text(c))[i] for i in range(3)]
    got = _eval(spark, [a for a, _ in ADDRESSES], *parts)
    assert got == [e for _, e in ADDRESSES]


RANGES = [
    ("1 - 25", (1, 25)), ("26-50", (26, 50)), ("76", (76, None)), ("51+", (None, None)),
    ("-5 - 10", (None, 5)), ("1 - 2 - 3", (1, 2)), ("1.9 - 3", (1, 3)), ("", (None, None)),
    (" 1 - 25 ", (1, 25)), (None, (None, None)),
]


def test_range_bounds(spark, ansi):
    got = _eval(spark, [r for r, _ in RANGES], lambda c: range_bounds(c)[0], lambda c: range_bounds(c)[1])
    assert got == [e for _, e in RANGES]


PREFIXES = [("AGS-a", "AGS"), ("NL-x-2", "NL"), ("MEX3", "MEX3"), ("-x", ""), (" SON -a", " SON "), ("", ""), (None, None)]


def test_prefix_before_first_hyphen(spark, ansi):
    got = _eval(spark, [p for p, _ in PREFIXES], prefix_before)
    assert [g[0] for g in got] == [e for _, e in PREFIXES]


INTS = [
    ("12.0", 12), ("3.7", 3), ("-3.7", -3), (" 7 ", 7), ("5.", 5), ("abc", None), ("", None),
    ("1e3", None), ("3000000000", None), ("+4", 4), (".5", None), ("7\n", None), (None, None),
]


def test_lenient_int(spark, ansi):
    got = _eval(spark, [v for v, _ in INTS], lenient_int)
    assert [g[0] for g in got] == [e for _, e in INTS]


PRICES = [("12.5", "12.50"), (" 7 ", "7.00"), ("3.456", None), ("NA", None), ("-1.00", None), ("1,5", None), ("", None)]


def test_price_decimal(spark, ansi):
    got = _eval(spark, [v for v, _ in PRICES], price_decimal)
    assert [None if g[0] is None else str(g[0]) for g in got] == [e for _, e in PRICES]


DATES = [("2020-02-29", "2020-02-29"), ("2021-02-29", None), ("2020-1-05", None), ("05/01/2020", None), (" 2020-01-05", None), (None, None)]


def test_iso_date(spark, ansi):
    got = _eval(spark, [v for v, _ in DATES], iso_date)
    assert [None if g[0] is None else g[0].isoformat() for g in got] == [e for _, e in DATES]


def test_float32_never_raises(spark, ansi):
    got = _eval(spark, ["1.5", "NA", "", None], float32)
    assert [g[0] for g in got] == [1.5, None, None, None]


def test_curate_text_is_narrow(spark, ansi):
    # Made-up text for the test.
    got = _eval(spark, ["ÁÉÍÓÚáéíóú\nñüèÑ\r"], curate_text)
    assert got[0][0] == "AEIOUaeiouñüèÑ\r"
    assert _eval(spark, ["SK-1", "SK\n1", "", "ñ\n", None], curate_text) == [("SK-1",), ("SK1",), ("",), ("ñ",), (None,)]
