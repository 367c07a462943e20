"""The demand forecast, fitted on history before a held-out month, predicts that month
better than the last month's units and better than zero."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from partsflow.plans import catalog
from partsflow.plans.lines import line_values
from partsflow.sources.exports import read_export


@pytest.mark.parametrize("cut", ["2021-06-01", "2021-11-01"])
def test_forecast_beats_naive_on_held_out_month(spark, cut):
    lines = read_export(spark, data_dir("sf0.01"), "ordenes")
    forecast = catalog.demand_forecast_sku_month(lines.where(F.col("fecha_orden") < cut))
    assert {r[0].isoformat() for r in forecast.select("forecast_month").distinct().collect()} == {cut}
    actual = (
        line_values(lines)
        .where((F.trunc("order_date", "month") == F.lit(cut).cast("date")) & F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("units").alias("actual"))
    )
    scored = forecast.join(actual, "sku", "left").fillna(0, subset=["actual"])
    r = scored.agg(
        F.avg(F.abs(F.col("units_forecast") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_month_units") - F.col("actual"))).alias("naive"),
        F.avg(F.col("actual")).alias("zero"),
    ).first()
    assert r["model"] < r["naive"]
    assert r["model"] < r["zero"]


def test_running_month_is_forecast_not_history(spark):
    # Made-up lines for the test: history through March, plus one day of April.
    rows = [("O1", "S", "C", "P1", "10", "1.00", "2021-01-15", None, None),
            ("O2", "S", "C", "P1", "20", "1.00", "2021-02-15", None, None),
            ("O3", "S", "C", "P1", "30", "1.00", "2021-03-15", None, None),
            ("O4", "S", "C", "P1", "1", "1.00", "2021-04-01", None, None)]
    cols = ", ".join(f"{c} string" for c in ["orden_id", "sucursal_id", "cliente_id", "sku", "cantidad", "precio", "fecha_orden", "fecha_envio", "fecha_entrega"])
    out = catalog.demand_forecast_sku_month(spark.createDataFrame(rows, cols)).first()
    assert out["forecast_month"].isoformat() == "2021-04-01"
    assert out["last_month_units"] == 30 and out["history_months"] == 3
