"""Current tables switch together, text exports keep every character, tokens hide ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from partsflow.plans import curation, masking, refresh
from partsflow.sources.exports import EXPORTS, read_export


def test_readers_see_the_last_complete_run(spark, tmp_path, monkeypatch):
    root, folder = str(tmp_path / "lake"), data_dir("sf0.001")
    with pytest.raises(LookupError):
        refresh.current_tables(spark, root)
    refresh.nightly_refresh(spark, folder, root, "first")
    rows = {name: df.count() for name, df in refresh.current_tables(spark, root).items()}
    assert refresh.current_run(spark, root) == "first" and set(rows) == set(refresh.BUSINESS_TABLES)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh.storage, "write_csv_sample", stop)
        with pytest.raises(RuntimeError):
            refresh.nightly_refresh(spark, folder, root, "second")
    assert refresh.current_run(spark, root) == "first"
    # Any reader finds each table at its fixed path, with the rows and columns of one run only.
    def plain_reads():
        return {name: spark.read.parquet(f"{root}/current/{name}") for name in refresh.BUSINESS_TABLES}

    assert {name: df.count() for name, df in plain_reads().items()} == rows
    for _ in range(2):
        refresh.nightly_refresh(spark, folder, root, "second")
        assert refresh.current_run(spark, root) == "second"
        assert {name: df.count() for name, df in plain_reads().items()} == rows
        assert all("run" not in df.columns for df in plain_reads().values())
    assert {name: df.count() for name, df in refresh.current_tables(spark, root).items()} == rows


def test_a_stopped_switch_ends_with_the_next_run(spark, tmp_path, monkeypatch):
    root, folder = str(tmp_path / "lake"), data_dir("sf0.001")
    refresh.nightly_refresh(spark, folder, root, "first")
    switch = refresh.storage.switch_folder

    def stopped_between_moves(spark, source, target, replaced):
        switch(spark, target, f"{replaced}", f"{replaced}-unused")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh.storage, "switch_folder", stopped_between_moves)
        with pytest.raises(RuntimeError):
            refresh.nightly_refresh(spark, folder, root, "second")
    assert refresh.current_run(spark, root) is None
    refresh.nightly_refresh(spark, folder, root, "second")
    assert refresh.current_run(spark, root) == "second"


def test_identifiers_reach_the_business_tables_unchanged(spark, tmp_path):
    folder = data_dir("sf0.001")
    refresh.nightly_refresh(spark, folder, str(tmp_path), "r")
    columns = ["cliente_id", "telefono", "numero_tarjeta"]
    kept = refresh.current_table(spark, str(tmp_path), "detalle_cliente_direccion").select(columns)
    exported = read_export(spark, folder, "detalle_cliente").select(columns).replace(list(curation.NULL_TOKENS), None)
    assert exported.where(F.col("numero_tarjeta").startswith("0")).count() > 0
    assert exported.exceptAll(kept).count() == 0 and kept.exceptAll(exported).count() == 0


def test_tokens_join_but_hide_customers(spark, tmp_path):
    folder = data_dir("odd")
    found = masking.publish_masked_tables(spark, folder, str(tmp_path / "a"), b"made up for the test")
    customers, lines = read_export(spark, folder, "detalle_cliente"), read_export(spark, folder, "ordenes")
    assert found.count() == customers.count()
    per_id = customers.join(lines.groupBy("cliente_id").agg(F.count(F.lit(1)).alias("n")), "cliente_id", "left")
    expected = sorted(r[0] for r in per_id.select(F.coalesce("n", F.lit(0))).collect())
    assert sorted(r["order_lines"] for r in found.collect()) == expected
    masked = spark.read.parquet(str(tmp_path / "a" / "ordenes"))
    assert "cliente_id" not in masked.columns and masked.where("cliente_token IS NULL").count() == lines.where("cliente_id IS NULL").count()
    assert masked.select("cliente_token").distinct().count() == lines.select("cliente_id").distinct().count()
    other = masking.publish_masked_tables(spark, folder, str(tmp_path / "b"), b"another secret")
    assert other.join(found, "cliente_token", "left_semi").count() == 0
    with pytest.raises(ValueError):
        masking.customer_token(b"")
