"""Values that the exports seldom hold: old sales, late dates, returns, list prices of zero."""

from __future__ import annotations

import pytest

from partsflow.plans import catalog, customers, loads

LINE = "orden_id string, sucursal_id string, cliente_id string, sku string, cantidad string, precio string, fecha_orden string, fecha_envio string, fecha_entrega string"


def lines_of(spark, rows):
    """Order lines, made up for the test, from (order, customer, sku, units, price, date)."""
    return spark.createDataFrame([(o, "S", c, s, q, p, d, None, None) for o, c, s, q, p, d in rows], LINE)


def test_forecast_uses_the_whole_history(spark):
    lines = lines_of(spark, [("O1", "C", "OLD", "120", "1.00", "2019-03-05"), ("O2", "C", "NEW", "10", "1.00", "2021-12-31")])
    found = {r["sku"]: r for r in catalog.demand_forecast_sku_month(lines).collect()}
    assert found["OLD"]["units_forecast"] > 0 and found["OLD"]["history_months"] == 34
    assert found["NEW"]["units_forecast"] == 10.0


def test_segments_take_late_orders_and_returns(spark):
    rows = [(f"O{k}", f"C{k}", "P", str(k + 1), "9.00", f"2021-0{k % 9 + 1}-03") for k in range(20)]
    rows += [("X1", "LATE", "P", "1", "5.00", "2022-02-20"), ("X2", "BACK", "P", "-3", "5.00", "2021-05-05"), ("X3", "UNDATED", "P", "1", "5.00", "NA")]
    found = {r["cliente_id"]: r for r in customers.customer_segments(lines_of(spark, rows)).collect()}
    assert len(found) == 23
    assert found["LATE"]["recency_days"] == 1 and found["LATE"]["segment"] is not None and found["BACK"]["segment"] is not None
    assert found["UNDATED"]["segment"] is None


@pytest.mark.parametrize("listed", ["0.00", "0.01"])
def test_price_deviation_without_a_usable_percentage(spark, listed):
    lines = lines_of(spark, [("O1", "C", "P", "2", "9999999.00", "2021-01-01")])
    tiers = spark.createDataFrame([("P", "part", "1 - 25", listed, "K", "1")], "sku string, nombre string, escala string, precio string, categoria_id string, stock string")
    (row,) = catalog.list_price_deviation(lines, tiers).collect()
    assert row["diff_pct"] is None


def test_facts_merge_is_repeatable_without_markers(spark, tmp_path):
    import datetime as dt

    facts = spark.createDataFrame(
        [(k, "visita", "d", 1.0, dt.datetime(2021, 1 + k % 3, 2), dt.datetime(2021, 4, 1), "O", "C") for k in range(30)],
        "hecho_id long, categoria string, descripcion string, valor double, fecha_hecho timestamp, fecha_carga timestamp, orden_id string, cliente_id string",
    )
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            loads.merge_facts(spark, facts, str(tmp_path / "facts"))
    finally:
        hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert spark.read.parquet(str(tmp_path / "facts")).count() == 30
