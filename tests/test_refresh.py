"""The nightly chain: layers and counts, restart after a stop, and idempotent reruns;
samples that are real rows of their tables."""

from __future__ import annotations

import csv
import glob

from conftest import data_dir
from partsflow.plans import curation, refresh
from partsflow.sources import exports, storage


def test_refresh_restarts_and_reruns_to_same_tables(spark, tmp_path):
    folder = data_dir("odd")
    root = str(tmp_path / "lake")
    # A stopped run: only the stage layer of two exports got written.
    for name in ["ordenes", "hechos"]:
        staged, _ = curation.stage_table(exports.read_export(spark, folder, name))
        storage.write_table(staged, f"{root}/runs/r1/stage/{name}")
    first = {(r["layer"], r["table_name"]): r["row_count"] for r in refresh.nightly_refresh(spark, folder, root, "r1").collect()}
    second = {(r["layer"], r["table_name"]): r["row_count"] for r in refresh.nightly_refresh(spark, folder, root, "r1").collect()}
    assert first == second
    for name in exports.EXPORTS:
        n = exports.read_export(spark, folder, name).count()
        assert first[("stage", name)] == n and first[("curated", name)] == n
    assert first[("curated", "ordenes_resumen")] > 0
    for name in refresh.BUSINESS_TABLES:
        assert first[("sample", name)] == min(10, first[("curated", name)])


def test_samples_are_rows_of_their_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = refresh.business_tables(lambda n: curation.read_curated(spark, folder, n))
    small = {"detalle_sucursal_estado": tables["detalle_sucursal_estado"]}
    out = refresh.publish_samples(spark, small, str(tmp_path / "t"), str(tmp_path / "s"), order_by={"detalle_sucursal_estado": ["sucursal_id"]})
    assert out.collect()[0]["sample_rows"] == 10
    files = glob.glob(str(tmp_path / "s" / "detalle_sucursal_estado" / "*.csv"))
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    table = {tuple("" if v is None else v for v in r) for r in spark.read.parquet(str(tmp_path / "t" / "detalle_sucursal_estado")).collect()}
    ids = sorted(r[0] for r in table)[:10]
    assert [r["sucursal_id"] for r in rows] == ids
    for r in rows:
        assert tuple(r.values()) in table


def test_sample_of_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "a string, b int")
    out = refresh.publish_samples(spark, {"vacia": empty}, str(tmp_path / "t"), str(tmp_path / "s"))
    assert out.collect()[0]["sample_rows"] == 0
    assert spark.read.parquet(str(tmp_path / "t" / "vacia")).count() == 0


def test_sample_file_keeps_empty_strings_apart_from_nulls(spark, tmp_path):
    # Made-up rows for the test: a quote, a comma, a line feed, spaces, '' and NULL.
    df = spark.createDataFrame([('say "hi", ok', " x ", "a\nb", ""), (None, "", None, "z")], "a string, b string, c string, d string")
    storage.write_csv_sample(df, str(tmp_path / "s"), order_by=["d"])
    (path,) = glob.glob(str(tmp_path / "s" / "*.csv"))
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    assert text == 'a,b,c,d\n"say ""hi"", ok", x ,"a\nb",""\n,"",,z\n'


def test_new_exports_start_a_new_run(spark, tmp_path):
    src = tmp_path / "exports"
    for name in exports.EXPORTS:
        spark.range(2).write.parquet(str(src / f"{name}.parquet"))
    before = refresh.export_fingerprint(spark, str(src))
    assert refresh.export_fingerprint(spark, str(src)) == before
    spark.range(3).write.mode("overwrite").parquet(str(src / "ordenes.parquet"))
    assert refresh.export_fingerprint(spark, str(src)) != before
