"""Generic operators against brute-force versions on built rows with a hot key."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from partsflow.operators.graph import connected_components
from partsflow.operators.prefix import bucketed_running_total, range_buckets
from partsflow.operators.partitioning import spread


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows belong to one hot key; some dates and values are NULL.
        key = "HOT" if i % 3 == 0 else f"K{rnd.randrange(40)}"
        day = None if rnd.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(30))
        value = None if rnd.random() < 0.1 else Decimal(rnd.randrange(-500, 5000)) / 100
        rows.append((key, f"O{i:05d}", day, value))
    return rows


def test_bucketed_running_total_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "k string, o string, d date, v decimal(18,2)")
    got = bucketed_running_total(df, "k", "d", [F.col("d").asc_nulls_last(), F.col("o").asc()], "v", "seq", "run")
    _check_running(df, got)


def test_range_bucketed_running_total_splits_the_hot_key(spark):
    df = spark.createDataFrame(_rows(), "k string, o string, d date, v decimal(18,2)")
    order = [F.col("d").asc_nulls_last(), F.col("o").asc()]
    bucketed = range_buckets(df, "k", order, partitions=16)
    assert bucketed.where("k = 'HOT'").select("_bucket").distinct().count() > 1
    got = bucketed_running_total(bucketed, "k", "_bucket", order, "v", "seq", "run")
    _check_running(df, got)


def _check_running(df, got):
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_last(), F.col("o").asc())
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select(
        "k", "o", F.row_number().over(w).alias("seq"),
        F.coalesce(F.sum("v").over(frame), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("run"),
    )
    a = sorted(tuple(r) for r in got.select("k", "o", "seq", "run").collect())
    b = sorted(tuple(r) for r in expected.collect())
    assert a == b


def test_connected_components_long_chain(spark):
    # A chain of 200 ids linked pairwise, plus isolated ids.
    edges = [(f"id{i:04d}", f"x{i}") for i in range(200)] + [(f"id{i + 1:04d}", f"x{i}") for i in range(199)]
    ents = spark.createDataFrame([(f"id{i:04d}",) for i in range(205)], "id string")
    labels = connected_components(ents, spark.createDataFrame(edges, "id string, ident string"))
    got = {r["id"]: r["label"] for r in labels.collect()}
    assert all(got[f"id{i:04d}"] == "id0000" for i in range(200))
    assert all(got[f"id{i:04d}"] == f"id{i:04d}" for i in range(200, 205))


def test_spread_keeps_rows(spark):
    df = spark.range(1000).coalesce(1)
    out = spread(df, 8)
    assert out.rdd.getNumPartitions() == 8
    assert sorted(r[0] for r in out.collect()) == list(range(1000))


def test_pairs_within_groups_matches_brute_force_with_a_hot_group(spark):
    from itertools import combinations

    from partsflow.operators.pairs import pairs_within_groups

    rnd = random.Random(9)
    rows = {("HOT", f"s{i:04d}") for i in range(300)}
    rows |= {(f"g{rnd.randrange(30)}", f"s{rnd.randrange(60):04d}") for _ in range(400)}
    df = spark.createDataFrame(sorted(rows), "g string, s string")
    got = sorted(tuple(r) for r in pairs_within_groups(df, "g", ["s"], block_size=16).collect())
    by_group = {}
    for g, s in rows:
        by_group.setdefault(g, []).append(s)
    expected = sorted((g, a, b) for g, items in by_group.items() for a, b in combinations(sorted(items), 2))
    assert got == expected
