"""Writing tables and samples, and checking what a finished write left behind.

Every write replaces its target (``overwrite``): a rerun never appends. Spark's file
committer writes ``_SUCCESS`` only after the whole job commits, which is how a
restarted chain tells finished outputs from ones cut off by a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system (any scheme)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """True when ``path`` holds data partitioned by ``column``, from a finished write or not."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(p))


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``; none when it does not exist."""
    fs, p = _hadoop_path(spark, root)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the folders ``<prefix><n>`` in ``root``, ascending."""
    ends = [n[len(prefix):] for n in folder_names(spark, root) if n.startswith(prefix)]
    return sorted(int(end) for end in ends if end.isdigit())


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty folder as a marker (``mkdirs`` is atomic on HDFS and object stores)."""
    fs, p = _hadoop_path(spark, path)
    fs.mkdirs(p)


def switch_folder(spark: SparkSession, source: str, target: str, replaced: str) -> None:
    """Move the folder ``source`` to ``target``; what was at ``target`` moves to ``replaced`` and stays there."""
    fs, new = _hadoop_path(spark, source)
    _, place = _hadoop_path(spark, target)
    _, old = _hadoop_path(spark, replaced)
    fs.mkdirs(old.getParent())
    moved = bool(fs.exists(place))
    if moved and not fs.rename(place, old):
        raise OSError(f"cannot move {target} to {replaced}")
    if not fs.rename(new, place):
        if moved:
            fs.rename(old, place)
        raise OSError(f"cannot move {source} to {target}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table as read back."""
    write_table(df, path)
    return spark.read.parquet(path)


def sample_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows: any ``n`` without ``order_by``, else the first ``n`` in that order.

    Each task keeps only its own first ``n`` rows before they are merged.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def write_csv_sample(
    df: DataFrame, path: str, n: int = 10, order_by: list[str] | None = None
) -> None:
    """Write at most ``n`` rows of ``df`` as one comma-separated file with a header.

    Values keep their spaces, inner quotes are doubled and an empty string is written
    as ``""`` so that it stays distinct from NULL (written as nothing). Without
    ``order_by`` any ``n`` rows are taken; with it, the first ``n`` in that order.
    """
    (
        sample_rows(df, n, order_by)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def count_csv_sample(spark: SparkSession, path: str, schema: StructType) -> int:
    """Rows in a sample written by ``write_csv_sample`` for a table with ``schema``."""
    text = StructType([StructField(name, StringType()) for name in schema.names])
    reader = spark.read.schema(text).option("header", True).option("multiLine", True).option("escape", '"')
    return reader.csv(path).count()


def publish_with_sample(
    spark: SparkSession,
    df: DataFrame,
    table_path: str,
    sample_path: str,
    n: int = 10,
    order_by: list[str] | None = None,
) -> int:
    """Write a table and its CSV sample, computing the table once.

    The sample is taken from the written table rather than by recomputing ``df``, so the
    expensive plan runs once and nothing needs to stay cached in executor memory.
    Returns the number of sample rows.
    """
    write_table(df, table_path)
    written = spark.read.parquet(table_path)
    write_csv_sample(written, sample_path, n=n, order_by=order_by)
    return count_csv_sample(spark, sample_path, written.schema)
