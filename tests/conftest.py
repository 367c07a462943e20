"""Shared fixtures: one local Spark session, DuckDB views over an export folder and a
row-set comparison that tolerates float rounding."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

EXPORT_NAMES = (
    "ordenes", "detalle_cliente", "detalle_sucursal", "productos", "detalle_productos",
    "detalle_categoria", "hechos", "cliente_versiones", "ordenes_cambios", "hechos_lotes",
)


def data_dir(scale: str) -> str:
    """Folder ``scale`` (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="partsflow-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("partsflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.partsflow.warehouse", tempfile.mkdtemp(prefix="partsflow-test-wh-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in EXPORT_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel_tol: float = 1e-9):
    """Equal multisets of rows; floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
