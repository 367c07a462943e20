"""Identity clusters against a brute-force union-find; segments for basic soundness."""

from __future__ import annotations

import re

from conftest import data_dir
from pyspark.sql import functions as F

from partsflow.plans import customers
from partsflow.sources.exports import CUSTOMER_COLUMNS, read_export


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb])
            parent[hi] = lo

    owner = {}
    for r in rows:
        cid = r["cliente_id"]
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        idents = []
        if r["email"] is not None:
            e = r["email"].strip(" ").lower()
            if "@" in e:
                idents.append("e:" + e)
        card = r["numero_tarjeta"]
        if card is not None and re.fullmatch(r"[0-9]{16}", card):
            idents.append("c:" + card)
        if r["telefono"] is not None:
            digits = "".join(ch for ch in r["telefono"] if "0" <= ch <= "9")
            if len(digits) >= 10:
                idents.append("p:" + digits)
        for ident in idents:
            if ident in owner:
                union(owner[ident], cid)
            else:
                owner[ident] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), set()).add(cid)
    out = {}
    for root, ids in members.items():
        smallest = min(ids, key=lambda s: s.encode("utf-8"))
        for cid in ids:
            out[cid] = (smallest, len(ids))
    return out


def _check(spark, df):
    got = {r["cliente_id"]: (r["cluster_id"], r["cluster_size"]) for r in customers.customer_identity_clusters(df).collect()}
    assert got == _brute_force_clusters(df.collect())


def test_identity_clusters_on_built_rows(spark):
    # Made-up customers for the test: a chain a-b (e-mail), b-c (card), c-d (phone),
    # a loner, a NULL id, identifiers too short to count and an upper-case e-mail.
    rows = [
        ("C4", "x", " Ana@Mail.test ", "555-1", "tarjeta", "1111222233334444", None),
        ("C2", "x", "ana@mail.test", "12", "tarjeta", "9999888877776666", None),
        ("C3", "x", "other@mail.test", "(55) 1234-5678", "tarjeta", "9999888877776666", None),
        ("C1", "x", "c1-no-at", "55 1234 5678", "efectivo", "", None),
        ("C9", "x", "loner@mail.test", "123", "efectivo", None, None),
        (None, "x", "ana@mail.test", None, None, None, None),
        ("C5", "x", None, "123456789", "tarjeta", "123", None),
        ("C6", "x", None, "1-23456789", "tarjeta", "12345678901234567", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    _check(spark, df)


def test_identity_clusters_on_exports(spark):
    _check(spark, read_export(spark, data_dir("odd"), "detalle_cliente"))


def test_segments_cover_every_customer(spark):
    lines = read_export(spark, data_dir("sf0.01"), "ordenes")
    seg = customers.customer_segments(lines, k=4).collect()
    assert len(seg) == lines.where("cliente_id IS NOT NULL").select("cliente_id").distinct().count()
    seg = [r for r in seg if r["segment"] is not None and r["cliente_id"] != customers.WALK_IN_CUSTOMER]
    assert {r["segment"] for r in seg} <= {0, 1, 2, 3}
    by_segment = {}
    for r in seg:
        by_segment.setdefault(r["segment"], []).append(float(r["monetary"]))
    means = [sum(v) / len(v) for _, v in sorted(by_segment.items())]
    assert means == sorted(means)


def test_segments_are_well_separated(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    seg = customers.customer_segments(read_export(spark, data_dir("odd"), "ordenes"))
    seg = seg.where(F.col("segment").isNotNull() & (F.col("cliente_id") != customers.WALK_IN_CUSTOMER) & (F.col("monetary") >= 0))
    logs = seg.select(
        "segment",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in ("recency_days", "frequency", "monetary")],
    )
    raw = VectorAssembler(inputCols=["recency_days", "frequency", "monetary"], outputCol="raw").transform(logs)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    assert ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(scaled) > 0.3
    sizes = [r["count"] for r in seg.groupBy("segment").count().collect()]
    assert min(sizes) >= 0.02 * sum(sizes)
