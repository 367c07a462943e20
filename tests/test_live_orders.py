"""The wide order table stays the same whichever way its exports are loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck_for
from partsflow.plans import live_orders, loads
from partsflow.sources.exports import CUSTOMER_VERSIONS, ORDER_CHANGES, read_export


def test_exports_in_any_order_again_and_after_a_stop(spark, tmp_path, monkeypatch):
    source, target = data_dir("odd"), str(tmp_path / "orders")
    fixed = {name: read_export(spark, source, name).limit(3000) if name == "ordenes" else read_export(spark, source, name) for name in live_orders.FIXED}
    small = str(tmp_path / "small.parquet")
    fixed["ordenes"].write.parquet(small)
    fixed["ordenes"] = spark.read.parquet(small)
    versions, changes = read_export(spark, source, CUSTOMER_VERSIONS), read_export(spark, source, ORDER_CHANGES)

    def load(k):
        part = F.col("lote") % 4 == k
        return live_orders.load_exports(spark, fixed, versions.where(part), changes.where(part), target)

    load(2)
    load(0)
    with monkeypatch.context() as m:  # a load that stops before its end
        m.setattr(live_orders, "_finish", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(3)
    load(3)
    live_orders.write_whole(spark, target)
    table = load(1)
    con = duck_for(source)
    con.execute(f"CREATE OR REPLACE VIEW ordenes AS SELECT * FROM read_parquet('{small}/*.parquet')")
    expected = con.execute(live_orders.CURRENT_ORDERS_SQL).fetchall()
    assert_same_rows(table.collect(), expected)

    finished = loads.finished_loads(spark, target)
    assert_same_rows(load(0).collect(), expected)
    assert loads.finished_loads(spark, target) == finished


def test_a_load_writes_only_what_it_affects(spark, tmp_path):
    source, target = data_dir("sf0.001"), str(tmp_path / "orders")
    fixed = {name: read_export(spark, source, name) for name in live_orders.FIXED}
    versions, changes = read_export(spark, source, CUSTOMER_VERSIONS), read_export(spark, source, ORDER_CHANGES)
    last = changes.agg(F.max("lote")).first()[0]
    live_orders.load_exports(spark, fixed, versions, changes.where(F.col("lote") < last), target)
    table = live_orders.load_exports(spark, fixed, versions.limit(0), changes.where(F.col("lote") == last), target)
    newest = f"{loads.finished_loads(spark, target)[-1]}/rows"
    orders = {r[0] for r in changes.where(F.col("lote") == last).select("orden_id").collect()}
    written = {r[0] for r in spark.read.parquet(newest).select("orden_id").collect()}
    assert written and written <= orders
    assert_same_rows(table.collect(), duck_for(source).execute(live_orders.CURRENT_ORDERS_SQL).fetchall())
