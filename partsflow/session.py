"""Session-level helpers: where jobs may write and checkpoint.

Jobs never invent a machine-local folder on a cluster. Reliable checkpoints and job
outputs go under ``spark.checkpoint.dir`` (a shared folder the cluster names). Only a
``local[...]`` session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from partsflow import __version__

WAREHOUSE_CONF = "spark.partsflow.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local session
    gets a fresh temporary folder; a cluster session raises, since a folder on one
    machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current is not None:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="partsflow-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables when the caller gives no root.

    ``spark.partsflow.warehouse`` wins; otherwise a ``warehouse`` folder beside the
    checkpoints.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/partsflow-warehouse"


def output_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable folder for ``job`` run over the exports in ``source_dir``.

    Each source folder gets its own subfolder, so runs over different exports never
    overwrite each other, and a rerun over the same exports replaces its own output.
    The library version is part of the path: resumable state (stream checkpoints,
    finished refresh steps, merge targets) written by another version is never reused.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/v{__version__}/{digest}/{job}"


def build_session(app_name: str = "partsflow", master: str | None = None) -> SparkSession:
    """Session with the settings these jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns joins
    with a small runtime side into broadcast joins, and splits skewed join partitions.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Let Spark remove reliable checkpoints it wrote once their DataFrames are gone
        # (the connected components and the bucketed running totals checkpoint often).
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streams that drop repeated facts remember every id; RocksDB keeps them on disk.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
