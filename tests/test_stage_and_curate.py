"""Staging: null tokens, one type per column, trimmed headers and delimited text that
survives quoting. Curation: folded values and headers, same rows, idempotent."""

from __future__ import annotations

import pytest

from conftest import data_dir
from partsflow.plans import curation
from partsflow.sources import exports


def test_type_choice(spark):
    rows = [("1", "1.5", "TRUE", "2020-01-01", None), (" 2 ", "3", "false", "x", None), ("NA", "", "null", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    _, report = curation.stage_table(df)
    assert [t for _, t, _ in report] == ["bigint", "double", "boolean", "string", "double"]
    assert [n for _, _, n in report] == [1, 1, 1, 1, 3]


def test_duplicate_headers_after_trim_are_rejected(spark):
    df = spark.createDataFrame([("1", "2")], "`a` string, `a ` string")
    with pytest.raises(ValueError):
        curation.stage_table(df)


def test_stage_report_over_exports(spark):
    report = {(r["table_name"], r["column_name"]): r for r in curation.run_stage_exports(spark, data_dir("odd")).collect()}
    assert report[("hechos", "hecho_id")]["stage_type"] == "bigint"
    assert report[("hechos", "fecha_hecho")]["stage_type"] == "timestamp"
    assert report[("ordenes", "fecha_orden")]["stage_type"] == "string"


def test_curate_values_headers_and_idempotence(spark):
    # Made-up rows for the test, with accents, a line feed, a carriage return and ñ/ü.
    df = spark.createDataFrame(
        [("Áé\níó\r\nú ñ ü", 12.0, 10000000.0), (None, None, None)], "`descripción` string, valor double, big double"
    )
    cur = curation.curate_table(df)
    assert cur.columns == ["descripcion", "valor", "big"]
    rows = cur.collect()
    assert rows[0][0] == "Aeio\ru ñ ü"
    assert rows[0][1] == "12.0" and rows[0][2] == "1.0E7"
    assert rows[1][0] is None
    again = curation.curate_table(cur)
    assert again.collect() == rows


def test_curate_tables_report(spark):
    report = {r["table_name"]: r for r in curation.run_curate_tables(spark, data_dir("odd")).collect()}
    assert set(report) == set(exports.EXPORTS)
    for name in exports.EXPORTS:
        assert report[name]["row_count"] == exports.read_export(spark, data_dir("odd"), name).count()


def test_caller_types_override_inference(spark):
    rows = [("007", "12", "x"), ("010", "NA", "y")]
    df = spark.createDataFrame(rows, "tarjeta string, n string, s string")
    staged, report = curation.stage_table(df, text_columns=["tarjeta"], types={"n": "double"})
    assert [t for _, t, _ in report] == ["string", "double", "string"]
    assert [tuple(r) for r in staged.collect()] == [("007", 12.0, "x"), ("010", None, "y")]
