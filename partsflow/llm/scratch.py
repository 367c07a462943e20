"""Folders and files that operators write in the shared storage of the cluster."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from partsflow.session import warehouse_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the warehouse all machines share."""
    return f"{warehouse_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_file(folder: str, name: str, parts: list[bytes]) -> str:
    """Write one file under a name that no other attempt uses; return its path.

    A lost or repeated task leaves a file that no manifest names, never a torn one.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def read_file(path: str) -> bytes:
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_stream(inner, compression=None) as f:
        return f.read()
