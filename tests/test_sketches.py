"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir, duck_for
from partsflow.plans import sketches
from partsflow.sources.exports import read_export

LV = """
WITH lv AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(cantidad, ' '), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER) AS units,
    CASE WHEN regexp_full_match(trim(precio, ' '), '[0-9]+(\\.[0-9]{1,2})?')
         THEN TRY_CAST(trim(precio, ' ') AS DECIMAL(12,2)) END AS price,
    CASE WHEN regexp_full_match(fecha_orden, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(fecha_orden, '%Y-%m-%d') AS DATE) END AS order_date
  FROM ordenes
), l AS (SELECT *, units * price AS amount FROM lv)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {
        (r["sucursal_id"], r["month"]): r["customers_est"]
        for r in sketches.run_approx_distinct_customers_by_branch_month(spark, folder).collect()
    }
    exact = dict(
        ((b, m), n)
        for b, m, n in duck_for(folder).execute(
            LV + "SELECT sucursal_id, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT cliente_id) FROM l GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n == 0:
            assert got[key] == 0
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    rows = sketches.run_approx_order_revenue_quantiles(spark, folder).collect()
    con = duck_for(folder)
    revenues = {}
    for estado, rev in con.execute(
        LV + """, o AS (SELECT orden_id, sum(amount) AS revenue, min(sucursal_id) AS sid FROM l GROUP BY 1 HAVING sum(amount) IS NOT NULL),
        b AS (SELECT sucursal_id, upper(trim(split_part(translate(sucursal, 'áéíóúÁÉÍÓÚ' || chr(10), 'aeiouAEIOU'), '-', 1), ' ')) AS estado FROM detalle_sucursal)
        SELECT b.estado, o.revenue FROM o LEFT JOIN b ON o.sid = b.sucursal_id"""
    ).fetchall():
        revenues.setdefault(estado, []).append(float(rev))
    assert {r["estado"] for r in rows} == set(revenues)
    for r in rows:
        vals = revenues[r["estado"]]
        assert r["orders"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = float(r[name])
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= math.ceil((q + 0.01) * len(vals))
            assert at_or_below >= math.floor((q - 0.01) * len(vals))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r["sku"]: r["lines_est"] for r in sketches.run_approx_sku_heavy_hitters(spark, folder).collect()}
    lines = read_export(spark, folder, "ordenes").where("sku IS NOT NULL")
    n = lines.count()
    exact = {r["sku"]: r["count"] for r in lines.groupBy("sku").count().collect()}
    for sku, c in exact.items():
        if c >= 0.01 * n:
            assert sku in got and abs(got[sku] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert sku not in got


def test_heavy_hitters_at_the_threshold(spark):
    # Made-up order lines for the test: 10,000 lines with a SKU, one SKU on a third of
    # them, one exactly on 1%, one just under, and lines without a SKU that never count.
    skus = ["HOT"] * 3334 + ["EDGE"] * 100 + ["UNDER"] * 99 + [f"S{i}" for i in range(6467)]
    rows = [(f"O{i}", s) for i, s in enumerate(skus)] + [("X", None)] * 500
    lines = spark.createDataFrame(rows, "orden_id string, sku string")
    got = {r["sku"]: r["lines_est"] for r in sketches.approx_sku_heavy_hitters(lines).collect()}
    assert got == {"HOT": 3334, "EDGE": 100}
