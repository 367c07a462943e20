"""Searches read the index alone and accept any phrase."""

from __future__ import annotations

from conftest import data_dir
from partsflow.plans import review_search
from partsflow.sources.exports import read_export


def test_search_uses_only_the_index(spark, tmp_path):
    review_search.build_index(spark, read_export(spark, data_dir("odd"), "hechos"), str(tmp_path))
    found = review_search.search(spark, str(tmp_path), ["Pieza  DAÑADA, pieza", "pieza dañada", "123", "", "palabrainexistente"], best=3)
    plan = found._jdf.queryExecution().toString()
    assert "hechos.parquet" not in plan and "In(word" in plan
    rows = found.collect()
    by_phrase = {p: [(r["rank"], r["hecho_id"], r["score"]) for r in rows if r["phrase"] == p] for p in {r["phrase"] for r in rows}}
    assert set(by_phrase) == {"Pieza  DAÑADA, pieza", "pieza dañada"}
    first, second = by_phrase.values()
    assert first == second and len(first) == 3


def test_search_of_an_empty_index(spark, tmp_path):
    review_search.build_index(spark, read_export(spark, data_dir("odd"), "hechos").limit(0), str(tmp_path))
    assert review_search.search(spark, str(tmp_path)).count() == 0
