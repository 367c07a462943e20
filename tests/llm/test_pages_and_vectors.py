"""Web archives and embedding searches."""

from __future__ import annotations

import base64
import hashlib
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from partsflow.llm import graph_search, pivot_index, warc


def test_loser_tree_merges_runs():
    random.seed(0)
    for k in range(12):
        runs = [sorted((random.randrange(50),) for _ in range(random.randrange(9))) for _ in range(k)]
        assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_archives_round_trip(spark):
    rows = [(5, "http://a.b/x", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://[bad", ""), (10, "http://w.é/ü x\ny", None), (11, "http://w.a.b/", "q" * 200_000)]
    captures = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    payloads = {p: (html or "").encode() for p, _, html in rows}
    found = {r["page_id"]: r for r in warc.read_archives(captures).collect()}
    assert set(found) == set(payloads)
    for page, payload in payloads.items():
        first = min(p for p, other in payloads.items() if other == payload)
        row = found[page]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page else ("revisit", first))
        assert row["payload"] == (payload if first == page else None)
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in captures.collect()]
    assert keys == sorted(keys) and len(keys) == len(rows)


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near copies, equal vectors, and vectors without a direction."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 32))
    rows = [(k, (centres[k % 60] + rng.normal(size=32) * (0.1 if k % 3 else 0.6)).tolist()) for k in range(900)]
    rows += [(1000 + k, rows[7][1]) for k in range(30)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (2004, [])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows


def cosines(rows):
    points = np.array([v for _, v in rows])
    points /= np.linalg.norm(points, axis=1)[:, None]
    return np.array([i for i, _ in rows]), points @ points.T


def test_pivot_index_finds_the_links(vectors):
    table, rows = vectors
    ids, close = cosines(rows)
    np.fill_diagonal(close, -1)
    links = dict(zip(ids.tolist(), (close >= 0.95).sum(1).tolist()))
    found = pivot_index.near_vectors(table).collect()
    assert len(found) == len(rows) + 5
    assert all(r["n_links"] <= links.get(r["vec_id"], 0) for r in found)
    assert sum(r["n_links"] for r in found) >= 0.97 * sum(links.values()) > 0
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in found)


@pytest.fixture(scope="module")
def crowded(spark):
    """A third of the vectors are different near copies of one, the first among them."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=32)
    rows = [(k, (rng.normal(size=32) if k % 3 else centre + rng.normal(size=32) * 0.22).tolist()) for k in range(6000)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows


def test_pivot_index_finds_the_links_of_a_large_group(crowded):
    table, rows = crowded
    _, close = cosines(rows)
    links = int((close >= 0.95).sum()) - len(rows)
    found = sum(r["n_links"] for r in pivot_index.near_vectors(table).collect())
    assert 0.97 * links <= found <= links


def test_graph_search_recall(vectors):
    table, rows = vectors
    ids, close = cosines(rows)
    found: dict[int, list] = {}
    for r in graph_search.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in found:
        row = close[list(ids).index(q)]
        best = [i for _, i in sorted((-c, i) for c, i in zip(row.round(12), ids.tolist()) if i != q)[:5]]
        hits += len(set(best) & set(found[q]))
    assert len(found) == sum(i % 50 == 0 for i in ids) and hits >= 0.9 * 5 * len(found)


def test_graph_search_leaves_a_large_group_of_near_copies():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(150, 64))[rng.integers(0, 150, 4096)] + rng.normal(size=(4096, 64)) * 0.6
    points[::3] = rng.normal(size=64) + rng.normal(size=(1366, 64)) * 0.2  # the first one, too
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = pd.DataFrame({"shard": 0, "kind": np.arange(4096), "unit": [p.tobytes() for p in points]})
    asked = rows[rows["kind"] % 15 == 1].rename(columns={"kind": "vec_id"})
    found = graph_search._search(graph_search._index(rows), asked, 6).groupby("query_id")["kind"].agg(set)
    hits = sum(len(found[q] & set(np.argsort(-(points @ points[q]))[:6].tolist())) for q in asked["vec_id"])
    assert hits >= 0.95 * 6 * len(asked)


def test_runs_in_pieces_are_merged_in_bounded_ranges(spark):
    rng = random.Random(4)
    rows = [(f"com,a){rng.randrange(40)}", f"2020-01-{rng.randrange(10, 30)}", k, f"archive-{k % 7}", k, 1) for k in range(6000)]
    by_archive = [sorted(r for r in rows if r[3] == f"archive-{k}") for k in range(7)]
    pieces = [run[k : k + 300] for run in by_archive for k in range(0, len(run), 300)]
    rng.shuffle(pieces)
    runs = spark.createDataFrame([r for piece in pieces for r in piece], warc._schema(warc.CAPTURE))
    merged = warc.merge_runs(runs, range_rows=200).selectExpr("*", "spark_partition_id() AS part").collect()
    assert [tuple(r)[:-1] for r in merged] == sorted(rows)
    sizes = Counter(r["part"] for r in merged)
    assert len(sizes) >= 25 and max(sizes.values()) < 600


def test_capture_times_and_damaged_payloads(spark):
    pages = spark.sql("""SELECT id AS page_id, 'http://a.b/' AS url, concat('page ', id) AS html, 'x' AS path, 'y' AS url_key,
                         IF(id = 2, NULL, TIMESTAMP '2020-01-01 00:00:00Z' + make_dt_interval(id)) AS captured FROM range(3)""")
    captures = warc.write_archives(pages)
    assert [r["captured"] for r in captures.orderBy("page_id").collect()] == ["2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z", "1970-01-01T00:00:00Z"]
    record = bytearray(warc.zlib.decompress(warc.record_bytes(1, None, "1970-01-01T00:00:00Z", b"payload", None), 31))
    record[record.index(b"payload")] ^= 1
    packer = warc.zlib.compressobj(6, warc.zlib.DEFLATED, 31)
    with pytest.raises(ValueError, match="damaged"):
        list(warc.parse_records(packer.compress(bytes(record)) + packer.flush()))


def test_long_records_are_read_in_linear_time():
    payload = random.Random(1).randbytes(60_000_000)  # can't be compressed
    began = time.process_time()
    assert next(warc.parse_records(warc.record_bytes(1, None, "1970-01-01T00:00:00Z", payload, None)))[-1] == payload
    assert time.process_time() - began < 20


def test_vectors_of_another_length_take_no_part(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0]), (4, [1.0, 0.0, 0.0]), (5, None)], "vec_id long, embedding array<double>")
    table = table.selectExpr("*", "1 AS kind", "2 AS unit", "3 AS shard", "4 AS n")
    found = pivot_index.near_vectors(table).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True)]
    assert sorted((r["query_id"], r["vec_id"]) for r in graph_search.nearest(table, table).collect()) == [(1, 2), (2, 1)]
    assert pivot_index.near_vectors(table.limit(0)).count() == graph_search.nearest(table.limit(0), table).count() == 0
