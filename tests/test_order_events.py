"""Two streams matched after stops and in any arrival order. Orders and facts are made up."""

from __future__ import annotations

import datetime as dt

from partsflow.streaming import jobs, order_events as events

DAY = dt.datetime(2021, 11, 1)
CHANGES = "cambio_id long, orden_id string, linea long, tipo string, cambiado timestamp_ntz"
FACTS = "hecho_id long, categoria string, orden_id string, fecha_hecho timestamp_ntz, valor double"


def at(days: float) -> dt.datetime:
    return DAY + dt.timedelta(days)


def followed(spark, folder, start, schema, rows):
    """Stream ``rows`` one file at a time, stopping after each."""
    for k, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        stream = jobs.export_stream(spark, f"{folder}/landing", spark.createDataFrame([], schema).schema)
        start(stream, f"{folder}/table", f"{folder}/checkpoint", available_now=True).awaitTermination()
    return f"{folder}/table"


def test_returns_meet_late_changes(spark, tmp_path):
    changes = [(1, "a", 1, "cambio", at(0)), (2, "a", 2, "baja", at(31)), (3, "a", 1, "alta", at(5)), (1, "a", 1, "cambio", at(0)), (4, "b", 1, "cambio", at(2))]
    facts = [(9, " Devolución", "a", at(30), 5.0), (9, " Devolución", "a", at(30), 5.0), (8, "devolución", "b", at(1), None), (7, "envío", "a", at(30), None)]
    made = followed(spark, tmp_path / "changes", events.start_changes, CHANGES, changes)
    returned = followed(spark, tmp_path / "facts", events.start_returns, FACTS, facts)
    assert [tuple(r)[:5] for r in events.read_returns_after_change(spark, returned, made).collect()] == [(9, 1, "a", 1, "cambio")]


def test_late_rows_withdraw_a_stalled_order(spark, tmp_path):
    changes = [(1, "a", 1, "alta", at(0)), (2, "a", 2, "alta", at(1)), (3, "a", 2, "baja", at(5)), (4, "b", 1, "alta", at(0)), (5, "c", 1, "alta", at(9))]
    made = followed(spark, tmp_path / "changes", events.start_changes, CHANGES, changes)
    sent = followed(spark, tmp_path / "facts", events.start_shipments, FACTS, [(1, "visita", None, at(5), None), (2, "ENVÍO", "b", at(5.1), None)])
    read = lambda: sorted((r["orden_id"], r["placed"], r["deadline"], r["open_lines"]) for r in events.read_stalled_orders(spark, sent, made).collect())
    assert read() == [("a", at(0), at(5), 1), ("b", at(0), at(5), 1)]
    followed(spark, tmp_path / "facts", events.start_shipments, FACTS, [(3, "envío", "b", at(5), None)])
    followed(spark, tmp_path / "changes", events.start_changes, CHANGES, [(6, "a", 1, "baja", at(2))])
    assert read() == []
