"""Where jobs keep their state: per source folder and per library version."""

from __future__ import annotations

from partsflow import __version__
from partsflow.session import checkpoint_dir, output_root
from partsflow.streaming import jobs


def test_output_root_is_per_source_and_version(spark):
    a = output_root(spark, "/data/exports/a", "job")
    b = output_root(spark, "/data/exports/b/", "job")
    assert a != b
    assert f"/v{__version__}/" in a and a.endswith("/job")
    assert output_root(spark, "/data/exports/a/", "job") == a


def test_checkpoint_dir_comes_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_stream_landing_for_file_and_folder_exports(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "ordenes.parquet"))
    assert jobs.export_landing(spark, str(tmp_path), "ordenes") == (str(tmp_path / "ordenes.parquet"), "*.parquet")
    (tmp_path / "hechos.parquet").write_bytes(b"")
    assert jobs.export_landing(spark, str(tmp_path), "hechos") == (str(tmp_path), "hechos.parquet")
