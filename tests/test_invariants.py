"""Invariants of the business tables on the export copy with repeated rows and keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from partsflow.plans import curation, marts


def test_wide_table_rows_per_line(spark):
    folder = data_dir("odd")
    cur = {n: curation.read_curated(spark, folder, n) for n in
           ["ordenes", "detalle_sucursal", "detalle_cliente", "productos", "detalle_productos", "detalle_categoria"]}
    wide_rows = marts.orders_expanded(
        cur["ordenes"], cur["detalle_sucursal"], cur["detalle_cliente"], cur["productos"],
        cur["detalle_productos"], cur["detalle_categoria"],
    ).count()

    def per_key(df, key, name):
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))

    # Categories have unique ids; every other dimension multiplies a line by its matches.
    lines = (
        cur["ordenes"]
        .join(per_key(cur["detalle_sucursal"], "sucursal_id", "nb"), "sucursal_id", "left")
        .join(per_key(cur["detalle_cliente"], "cliente_id", "nc"), "cliente_id", "left")
        .join(per_key(cur["productos"], "sku", "nt"), "sku", "left")
        .join(per_key(cur["detalle_productos"], "sku", "nd"), "sku", "left")
    )
    factor = F.greatest(F.coalesce("nb", F.lit(0)), F.lit(1))
    for c in ["nc", "nt", "nd"]:
        factor = factor * F.greatest(F.coalesce(c, F.lit(0)), F.lit(1))
    assert lines.agg(F.sum(factor)).first()[0] == wide_rows


def test_summary_counts_add_up(spark):
    lines = curation.read_curated(spark, data_dir("odd"), "ordenes")
    summary = marts.order_summary(lines)
    assert summary.agg(F.sum("numero_productos")).first()[0] == lines.where(F.col("sku").isNotNull()).count()
    assert summary.count() == lines.select("orden_id", "fecha_orden").distinct().count()


def test_curation_keeps_rows_and_is_idempotent(spark):
    raw = curation.read_curated(spark, data_dir("odd"), "detalle_cliente")
    again = curation.curate_table(raw)
    assert again.count() == raw.count()
    assert again.exceptAll(raw).count() == 0 and raw.exceptAll(again).count() == 0
