"""Recommendations leave out what customers have and foresee as much as the most-bought list. Orders built here are made up."""

from __future__ import annotations

import pyarrow as pa
from conftest import data_dir
from partsflow.plans import recommendations as rec
from partsflow.session import output_root
from partsflow.sources.exports import read_export


def test_given_customers_get_ten_new_parts(spark):
    folder = data_dir("sf0.01")
    rows = rec.run_recommend_parts(spark, folder).collect()
    lines, tiers = read_export(spark, folder, "ordenes"), read_export(spark, folder, "productos")
    bought = {(r["cliente_id"], r["sku"]) for r in rec.purchases(lines, tiers).collect()}
    catalogue = {r["sku"] for r in tiers.collect()}
    listed: dict[str, list] = {}
    for r in rows:
        assert r["sku"] in catalogue and (r["cliente_id"], r["sku"]) not in bought
        listed.setdefault(r["cliente_id"], []).append(r)
    assert listed.keys() == {c for c, _ in bought}
    for customer, own in listed.items():
        left = len(catalogue) - sum(c == customer for c, _ in bought)
        assert sorted(r["rank"] for r in own) == list(range(1, min(10, left) + 1)) and len({r["sku"] for r in own}) == len(own)
    hits = {r["method"]: r["hits"] for r in spark.read.parquet(f"{output_root(spark, folder, 'recommendations')}/hits").collect()}
    assert hits["similar customers"] >= 0.8 * hits["most bought"] > 0


def test_similar_customers_decide(spark):
    tiers = spark.createDataFrame([(s,) for s in ("jack", "tyre", "lamp", "fuse", "horn")], "sku string")
    # Whoever has a jack has a tyre; lamps are bought more often, but by others.
    rows = [(f"a{k}", s, f"o{k}{s}", "2020-01-01") for k in range(300) for s in ("jack", "tyre")] + [(f"b{k}", "lamp", f"p{k}", None) for k in range(330)]
    rows += [("new", "jack", "q1", "2020-01-01"), ("new", "fuse", "q2", "2020-02-01"), ("new", "fuse", "q3", None), (None, "horn", "q4", None), ("none", "unknown", "q5", None)]
    bought = rec.purchases(spark.createDataFrame(rows, "cliente_id string, sku string, orden_id string, fecha_orden string"), tiers)
    assert {(r["sku"], r["last"], r["in_last"]) for r in bought.where("cliente_id = 'new'").collect()} == {("jack", False, False), ("fuse", False, True)}
    found = {(r["cliente_id"], r["rank"]): r["sku"] for r in rec.recommend(bought, tiers).collect()}
    assert [found.get(("new", k)) for k in range(1, 5)] == ["tyre", "lamp", "horn", None] and ("none", 1) not in found


def test_purchases_of_one_customer_may_come_in_several_batches():
    # Place 3 is spoken for by two purchases, place 4 by one; 1 and 2 are the customer's own.
    rows = [("a", 1, [3, 4], [5, 5], [2, 3]), ("a", 2, [3, 1], [5, 9], [2, 1]), ("b", 3, [1], [9], [1]), ("b", 0, [1, 2, 3], [9, 7, 5], [0, 0, 0])]
    one = lambda c, place, places, buyers, both: {"cliente_id": c, "place": place, "size": 10.0, "leaning": 0.001, "places": places, "buyers": buyers, "both": both}
    ints = pa.list_(pa.int32())
    schema = pa.schema({"cliente_id": pa.string(), "place": pa.int32(), "size": pa.float64(), "leaning": pa.float64(), "places": ints, "buyers": ints, "both": ints})
    for size in (1, 2, 3, 4):
        batches = [pa.RecordBatch.from_pylist([one(*r) for r in rows[k:k + size]], schema) for k in range(0, len(rows), size)]
        found = [tuple(r.values()) for b in rec._rank_customers(iter(batches), 10) for r in b.to_pylist()]
        assert found == [("a", 1, 3), ("a", 2, 4), ("b", 1, 1), ("b", 2, 2)]
