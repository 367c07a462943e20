"""Streaming jobs end equal to their batch counterparts after stops and restarts.

Exports land as several files; the stream runs over the first files, stops, more
files land (including repeats of earlier rows), and a restart from the same checkpoint
finishes the job.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import assert_same_rows, data_dir, duck_for
from partsflow.plans import curation, facts, marts
from partsflow.plans.lines import line_values, money_sum
from partsflow.sources.exports import read_export
from partsflow.plans.sql import load
from partsflow.streaming import jobs, partial_log
from pyspark.sql import functions as F


def _land(spark, df, folder, name, parts, start=0):
    """Write ``df`` as ``parts`` Parquet files named ``<name>-<k>.parquet`` in ``folder``."""
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    fields = [
        pa.field(f.name, pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f for f in table.schema
    ]
    table = table.cast(pa.schema(fields))
    n = table.num_rows
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), f"{folder}/{name}-{start + k:03d}.parquet")


def _run_in_two_goes(spark, tmp_path, name, df, start, read, extra=None):
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, df, landing, name, parts=4)
    files = sorted(landing.iterdir())
    held = tmp_path / "held"
    held.mkdir()
    for f in files[2:]:
        f.rename(held / f.name)
    stream = jobs.export_stream(spark, str(landing), df.schema, f"{name}-*.parquet", max_files_per_trigger=1)
    start(stream, target, ckpt, available_now=True).awaitTermination()
    for f in sorted(held.iterdir()):
        f.rename(landing / f.name)
    if extra is not None:
        _land(spark, extra, landing, name, parts=1, start=10)
    stream = jobs.export_stream(spark, str(landing), df.schema, f"{name}-*.parquet", max_files_per_trigger=1)
    start(stream, target, ckpt, available_now=True).awaitTermination()
    return read(spark, target)


def test_stream_order_summary_matches_batch(spark, tmp_path):
    lines = read_export(spark, data_dir("odd"), "ordenes")
    got = _run_in_two_goes(spark, tmp_path, "ordenes", lines, jobs.start_order_summary, jobs.read_order_summary)
    expected = marts.build_order_summary(spark, data_dir("odd"))
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect(), rel_tol=1e-6)


def test_stream_branch_daily_sales_matches_batch(spark, tmp_path):
    lines = read_export(spark, data_dir("odd"), "ordenes")
    got = _run_in_two_goes(spark, tmp_path, "ordenes", lines, jobs.start_branch_daily_sales, jobs.read_branch_daily_sales)
    expected = (
        line_values(lines)
        .groupBy("sucursal_id", "order_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), money_sum("amount").alias("revenue"))
    )
    assert_same_rows(got.collect(), expected.collect())


def test_stream_facts_dedup_drops_late_repeats(spark, tmp_path):
    raw = read_export(spark, data_dir("odd"), "hechos")
    repeats = raw.orderBy("hecho_id").limit(50)
    got = _run_in_two_goes(spark, tmp_path, "hechos", raw, jobs.start_facts_dedup, jobs.read_facts_dedup, extra=repeats)
    expected = facts.facts_cleaned(raw)
    assert got.count() == expected.count()
    assert_same_rows(got.collect(), expected.collect())


def test_stream_hourly_counts_match_batch(spark, tmp_path):
    raw = read_export(spark, data_dir("odd"), "hechos")
    got = _run_in_two_goes(
        spark, tmp_path, "hechos", raw, jobs.start_facts_hourly_counts, jobs.read_facts_hourly_counts,
        extra=raw.orderBy(F.col("hecho_id").desc()).limit(30),
    )
    expected = (
        facts.facts_cleaned(raw)
        .groupBy("categoria", jobs.hour_start("fecha_hecho").alias("hour"))
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("valor").alias("valor_sum"))
    )
    assert_same_rows(got.collect(), expected.collect())


def test_watermarked_windows_never_exceed_exact_counts(spark, tmp_path):
    raw = read_export(spark, data_dir("odd"), "hechos")
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(spark, raw.orderBy("fecha_carga"), landing, "hechos", parts=6)
    stream = jobs.export_stream(spark, str(landing), raw.schema, "hechos-*.parquet", max_files_per_trigger=1)
    jobs.start_facts_watermarked_windows(stream, str(tmp_path / "t"), str(tmp_path / "c"), available_now=True).awaitTermination()
    got = {(r["categoria"], r["hour_start"].replace(tzinfo=None) if r["hour_start"].tzinfo else r["hour_start"]): r["facts"]
           for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    exact = {
        (r["categoria"], r["hour"]): r["facts"]
        for r in facts.facts_cleaned(raw).groupBy("categoria", jobs.hour_start("fecha_hecho").alias("hour")).count()
        .withColumnRenamed("count", "facts").collect()
    }
    assert got
    for key, n in got.items():
        assert n <= exact[key]


def test_snapshot_has_one_row_per_key_and_takes_later_batches(spark, tmp_path):
    lines = read_export(spark, data_dir("odd"), "ordenes")
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run_over(rows, parts, start):
        _land(spark, rows, landing, "ordenes", parts=parts, start=start)
        stream = jobs.export_stream(spark, str(landing), lines.schema, "ordenes-*.parquet", max_files_per_trigger=1)
        jobs.start_order_summary(stream, target, ckpt, available_now=True).awaitTermination()

    run_over(lines, 3, 0)
    assert partial_log.compact(spark, target, jobs.merged_order_summary) == 2
    snapshot = spark.read.parquet(partial_log.latest_snapshot(spark, target)[1])
    assert_same_rows(snapshot.collect(), marts.build_order_summary(spark, data_dir("odd")).collect(), rel_tol=1e-6)
    again = lines.orderBy("orden_id", "sku").limit(500)
    run_over(again, 1, 10)
    expected = marts.order_summary(curation.curate_table(lines.unionByName(again)))
    assert_same_rows(jobs.read_order_summary(spark, target).collect(), expected.collect(), rel_tol=1e-6)


def test_stock_follows_changes_in_any_order(spark, tmp_path):
    changes = read_export(spark, data_dir("odd"), "ordenes_cambios")
    tiers = read_export(spark, data_dir("odd"), "productos")
    got = _run_in_two_goes(
        spark, tmp_path, "ordenes_cambios", changes.orderBy(F.xxhash64("cambio_id")), jobs.start_reserved_lines,
        lambda s, target: jobs.read_stock_available(s, target, tiers), extra=changes.orderBy("cambio_id").limit(100),
    )
    assert_same_rows(got.collect(), duck_for(data_dir("odd")).execute(load("stream_stock_available")).fetchall())


def test_watermark_drops_facts_later_than_the_allowance(spark, tmp_path):
    import datetime as dt

    schema = "hecho_id bigint, categoria string, descripcion string, valor double, fecha_hecho timestamp_ntz, fecha_carga timestamp_ntz, orden_id string, cliente_id string"

    def fact(i, when):
        return (i, "visita", None, None, when, when, None, None)

    landing = tmp_path / "landing"
    landing.mkdir()
    day = dt.datetime(2021, 3, 1)
    # Made-up facts for the test, one file per micro-batch: hours 10 to 20; then a fact
    # two hours late (kept) and a repeat of fact 1; then a fact ten hours late, which
    # arrives once the watermark (latest time seen minus 6 hours) has reached 14:00 and
    # is dropped; then a fact two days on, which closes every hour.
    first = [fact(i, day + dt.timedelta(hours=10 + i)) for i in range(11)]
    files = [
        first,
        [fact(100, day + dt.timedelta(hours=18, minutes=30)), first[1]],
        [fact(101, day + dt.timedelta(hours=10, minutes=30))],
        [fact(200, day + dt.timedelta(days=2))],
    ]
    for k, rows in enumerate(files):
        _land(spark, spark.createDataFrame(rows, schema), landing, "hechos", parts=1, start=k)
    stream = jobs.export_stream(spark, str(landing), spark.createDataFrame([], schema).schema, "hechos-*.parquet", max_files_per_trigger=1)
    jobs.start_facts_watermarked_windows(stream, str(tmp_path / "t"), str(tmp_path / "c"), lateness="6 hours", available_now=True).awaitTermination()
    got = {r["hour_start"].hour: r["facts"] for r in spark.read.parquet(str(tmp_path / "t")).where("hour_start < '2021-03-02'").collect()}
    assert got[18] == 2          # fact 8 plus the fact two hours late
    assert got[10] == 1          # the fact ten hours late is dropped
    assert got[11] == 1          # the repeat of fact 1 counts once
    assert sum(got.values()) == 12


def test_stateless_facts_dedup_matches_clean_facts(spark, tmp_path):
    raw = read_export(spark, data_dir("odd"), "hechos")
    repeats = raw.orderBy("hecho_id").limit(50)
    got = _run_in_two_goes(
        spark, tmp_path, "hechos", raw, jobs.start_facts_dedup_against_table, jobs.read_facts_dedup, extra=repeats
    )
    expected = facts.facts_cleaned(raw)
    assert got.count() == expected.count()
    assert_same_rows(got.collect(), expected.collect())
