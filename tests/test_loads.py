"""Incremental month loads, the facts merge and customer versions stay exact under
reruns, reordering and restarts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck_for
from partsflow.plans import facts, loads
from partsflow.plans.sql import load
from partsflow.sources.exports import read_export


def test_month_loads_in_any_order_and_twice(spark, tmp_path):
    lines = read_export(spark, data_dir("odd"), "ordenes")
    target = str(tmp_path / "by_month")
    tagged = loads.with_order_month(lines)
    months = [r[0] for r in tagged.select("order_month").distinct().collect()]
    random.Random(3).shuffle(months)
    batches = [months[i::4] for i in range(4)]
    for batch in batches + batches[:2]:
        cond = F.col("order_month").isin([m for m in batch if m is not None])
        if None in batch:
            cond = cond | F.col("order_month").isNull()
        loads.load_order_months(tagged.where(cond).drop("order_month"), target)
    got = loads.read_order_months(spark, target)
    assert_same_rows(got.collect(), tagged.collect())
    loads.load_order_months(lines, target)
    assert loads.read_order_months(spark, target).count() == lines.count()


def test_facts_merge_in_batches_with_reruns(spark, tmp_path):
    raw = read_export(spark, data_dir("odd"), "hechos")
    target = str(tmp_path / "facts")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=11)
    for batch in [parts[2], parts[0], parts[0], parts[1], parts[2]]:
        loads.merge_facts(spark, batch, target)
    got = spark.read.parquet(target).select(*facts.FACT_COLUMNS)
    expected = facts.facts_cleaned(raw)
    assert got.count() == expected.count()
    assert_same_rows(got.collect(), expected.collect())


def test_exports_merge_in_any_order_and_again(spark, tmp_path):
    """Several source folders feed one target; the order and repeats of loads don't matter."""
    for name, merge, run in [
        ("cliente_versiones", "merge_customer_versions", loads.run_merge_customer_versions),
        ("ordenes_cambios", "merge_order_changes", loads.run_merge_order_changes),
    ]:
        changes = read_export(spark, data_dir("odd"), name)
        target = str(tmp_path / name)
        for k in (2, 0, 1, 2):
            folder = str(tmp_path / f"{name}-{k}")
            changes.where(F.col("lote") % 3 == k).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
            merged = run(spark, folder, target)
        assert_same_rows(merged.collect(), duck_for(data_dir("odd")).execute(load(merge)).fetchall())


def test_stopped_merge_leaves_the_table(spark, tmp_path):
    versions = read_export(spark, data_dir("odd"), "cliente_versiones")
    target = str(tmp_path / "customers")
    merged = loads.merge_customer_versions(spark, versions, target)
    before = loads.finished_loads(spark, target)
    merged.limit(5).write.parquet(f"{target}/v{2:012d}")  # a merge that stopped before its end
    assert loads.finished_loads(spark, target) == before
    assert loads.merge_customer_versions(spark, versions, target).count() == merged.count()


def test_merge_writes_what_it_brings_and_now_and_then_everything(spark, tmp_path):
    target = str(tmp_path / "values")
    held = {}
    written = []
    for n in range(1, 8):
        rows = [(k, n, f"value {n}") for k in range(n, n + 3)]
        held |= {k: (k, n, v) for k, n, v in rows}
        table = loads.merge_newest(spark, spark.createDataFrame(rows, "k long, n long, v string"), target, ["k"], ["n"], most_loads=3)
        assert_same_rows(table.collect(), list(held.values()))
        folders = loads.finished_loads(spark, target)
        assert len(folders) <= 3
        written.append(spark.read.parquet(folders[-1]).count())
    assert written == [3, 3, 3, 6, 3, 3, 9]


def test_late_change_does_not_revive_a_cancelled_line(spark, tmp_path):
    import datetime as dt

    schema = "cambio_id long, orden_id string, linea long, tipo string, sucursal_id string, cliente_id string, sku string, cantidad string, precio string, fecha_orden string, cambiado timestamp_ntz, lote long"

    def change(i, kind, hour, units=None):
        """A change made up for the test."""
        return (i, "O1", 1, kind, "S", "C", "P", units, "1.00", "2021-10-01", dt.datetime(2021, 10, 1, hour), i)

    target = str(tmp_path / "lines")

    def merge(*rows):
        found = loads.merge_order_changes(spark, spark.createDataFrame(list(rows), schema), target)
        return [r["cantidad"] for r in found.collect()]

    assert merge(change(1, "alta", 1, "5")) == ["5"]
    assert merge(change(4, "baja", 9)) == []
    assert merge(change(3, "cambio", 5, "7")) == []
    assert merge(change(5, "alta", 10, "2")) == ["2"]
