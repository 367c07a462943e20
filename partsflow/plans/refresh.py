"""The nightly chain: raw exports -> stage -> curated -> five business tables -> samples.

Each run writes into ``<root>/runs/<run_id>/<layer>/<table>``. A step whose output
already holds a committed write (``_SUCCESS``) is skipped, so a run stopped at any
point and started again with the same ``run_id`` redoes only unfinished steps and ends
with the same tables; a second complete run changes nothing. The default ``run_id`` is
the library version plus a fingerprint of the export files (names, sizes, modification
times), so new exports or new code start a new run.

When every step is done, the folder with all five business tables moves to
``<root>/current``, so each has one fixed path, ``<root>/current/<table>``, that any reader
can use; the tables it replaces move to ``<root>/replaced``. A run that stops before its end
changes nothing for readers. Between the two moves readers find no tables for a moment, but
never those of two runs; a read under way may fail then and has to start again. Where a stop
falls between the moves, running the refresh again ends the switch. On object stores without
a rename of folders the moves copy file by file: readers should wait there until
``current_run`` names the new run. One refresh runs at a time under one ``root``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow import __version__
from partsflow.plans import curation, marts
from partsflow.session import output_root
from partsflow.sources import delimited, exports, storage

BUSINESS_TABLES = [
    "detalle_cliente_direccion",
    "detalle_sucursal_estado",
    "productos_expandida",
    "ordenes_expandida",
    "ordenes_resumen",
]
REPORT_SCHEMA = "layer string, table_name string, row_count bigint"
SAMPLE_SCHEMA = "table_name string, sample_rows int"


#: Columns that stay text from stage to mart, as leading zeros are part of them.
IDENTIFIERS = ("orden_id", "sucursal_id", "cliente_id", "sku", "categoria_id", "telefono", "numero_tarjeta")


def business_tables(curated: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The five business tables, built from a function returning curated exports."""
    return {
        "detalle_cliente_direccion": marts.customer_addresses(curated(exports.CUSTOMERS)),
        "detalle_sucursal_estado": marts.branch_states(curated(exports.BRANCHES)),
        "productos_expandida": marts.products_expanded(
            curated(exports.PRICE_TIERS), curated(exports.PRODUCT_DETAIL), curated(exports.CATEGORIES)
        ),
        "ordenes_expandida": marts.orders_expanded(
            curated(exports.ORDER_LINES), curated(exports.BRANCHES), curated(exports.CUSTOMERS),
            curated(exports.PRICE_TIERS), curated(exports.PRODUCT_DETAIL), curated(exports.CATEGORIES),
        ),
        "ordenes_resumen": marts.order_summary(curated(exports.ORDER_LINES)),
    }


SOURCE_FORMATS = ("parquet", "delimited")


def source_path(source_dir: str, name: str, source_format: str = "parquet") -> str:
    """Where an export lives: ``<name>.parquet``, or ``<name>.csv`` for delimited text."""
    if source_format == "delimited":
        return f"{source_dir.rstrip('/')}/{name}.csv"
    return exports.table_path(source_dir, name)


def read_source(spark: SparkSession, source_dir: str, name: str, source_format: str = "parquet", sep: str = "|", multi_line: bool = True) -> DataFrame:
    """One raw export, from Parquet or from delimited text with a header."""
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"unknown source format {source_format!r}; expected one of {SOURCE_FORMATS}")
    if source_format == "delimited":
        return delimited.read_delimited(spark, source_path(source_dir, name, source_format), sep=sep, multi_line=multi_line)
    return exports.read_export(spark, source_dir, name)


def export_fingerprint(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> str:
    """Hash of the export files' paths, sizes and modification times (contents stay unread)."""
    paths = [source_path(source_dir, name, source_format) for name in exports.EXPORTS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("h"), F.xxhash64("modificationTime", "path").alias("g"))
    row = seen.agg(F.count(F.lit(1)), F.bit_xor("h"), F.bit_xor("g")).first()
    return hashlib.sha1(repr(tuple(row)).encode("utf-8")).hexdigest()[:16]


# ----------------------------------------------------------------- current tables

RUN_MARKER = "_run-"


def current_folder(root: str) -> str:
    return f"{root.rstrip('/')}/current"


def current_run(spark: SparkSession, root: str) -> str | None:
    """Id of the run whose business tables are current, if any run has been completed."""
    names = storage.folder_names(spark, current_folder(root))
    return next((n.removeprefix(RUN_MARKER) for n in names if n.startswith(RUN_MARKER)), None)


def publish_run(spark: SparkSession, root: str, run_id: str, tables: str) -> None:
    """Make the business tables in the folder ``tables`` current; nothing happens when they already are."""
    if current_run(spark, root) != run_id:
        storage.make_marker(spark, f"{tables}/{RUN_MARKER}{run_id}")
        replaced = f"{root.rstrip('/')}/replaced"
        number = max(storage.numbered_folders(spark, replaced, ""), default=0) + 1
        storage.switch_folder(spark, tables, current_folder(root), f"{replaced}/{number:08d}")


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current business tables by name, all of the same run."""
    if current_run(spark, root) is None:
        raise LookupError(f"no completed refresh under {root}")
    return {name: spark.read.parquet(f"{current_folder(root)}/{name}") for name in BUSINESS_TABLES}


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One current business table. Use ``current_tables`` to read several that belong together."""
    return current_tables(spark, root)[name]


def publish_samples(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    table_root: str,
    sample_root: str,
    n: int = 10,
    order_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write each table and a CSV sample of at most ``n`` of its rows.

    Each table is computed once: it is written, then sampled from the written copy.
    """
    def publish_one(name: str) -> tuple[str, int]:
        count = storage.publish_with_sample(
            spark, tables[name], f"{table_root}/{name}", f"{sample_root}/{name}", n=n,
            order_by=(order_by or {}).get(name),
        )
        return (name, count)

    return spark.createDataFrame(curation.for_each_table(publish_one, list(tables)), SAMPLE_SCHEMA)


def run_publish_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five business tables from the exports and publish their samples."""
    root = output_root(spark, source_dir, "publish")
    tables = business_tables(lambda name: curation.read_curated(spark, source_dir, name))
    return publish_samples(spark, tables, f"{root}/curated", f"{root}/sample")


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    run_id: str | None = None,
    source_format: str = "parquet",
    sep: str = "|",
    multi_line: bool = True,
) -> DataFrame:
    """Run the whole chain for the exports in ``source_dir`` under ``root``.

    Steps, in dependency order: stage the seven exports (Parquet, or delimited text
    files ``<name>.csv`` separated by ``sep``; without ``multi_line`` each is read by many tasks), curate them, build the five business
    tables from the curated layer, and write their samples. Returns one row per written
    table: ``layer``, ``table_name`` and ``row_count``.
    """
    run_id = run_id or f"v{__version__}-{export_fingerprint(spark, source_dir, source_format)}"
    base = f"{root.rstrip('/')}/runs/{run_id}"
    stage, curated, sample = f"{base}/stage", f"{base}/curated", f"{base}/sample"

    def stage_one(name: str) -> None:
        if not storage.is_complete(spark, f"{stage}/{name}"):
            raw = {name: read_source(spark, source_dir, name, source_format, sep, multi_line)}
            staged, _ = curation.stage_table(curation.source_table(raw, name), text_columns=IDENTIFIERS)
            storage.write_table(staged, f"{stage}/{name}")

    def curate_one(name: str) -> None:
        if not storage.is_complete(spark, f"{curated}/{name}"):
            staged = {name: spark.read.parquet(f"{stage}/{name}")}
            storage.write_table(curation.curate_table(curation.source_table(staged, name)), f"{curated}/{name}")

    business = current_folder(root) if current_run(spark, root) == run_id else f"{base}/tables"

    def build_one(name: str) -> None:
        if not storage.is_complete(spark, f"{business}/{name}"):
            storage.write_table(tables[name], f"{business}/{name}")

    def sample_one(name: str) -> None:
        if not storage.is_complete(spark, f"{sample}/{name}"):
            storage.write_csv_sample(spark.read.parquet(f"{business}/{name}"), f"{sample}/{name}")

    # Each layer finishes before the next starts; tables within a layer are independent.
    curation.for_each_table(stage_one, list(exports.EXPORTS))
    curation.for_each_table(curate_one, list(exports.EXPORTS))
    tables = business_tables(lambda n: spark.read.parquet(f"{curated}/{n}"))
    curation.for_each_table(build_one, BUSINESS_TABLES)
    curation.for_each_table(sample_one, BUSINESS_TABLES)
    publish_run(spark, root, run_id, business)

    report = []
    for name in exports.EXPORTS:
        report.append(("stage", name, spark.read.parquet(f"{stage}/{name}").count()))
    for name in exports.EXPORTS:
        report.append(("curated", name, spark.read.parquet(f"{curated}/{name}").count()))
    current = current_tables(spark, root)
    for name in BUSINESS_TABLES:
        report.append(("curated", name, current[name].count()))
    for name in BUSINESS_TABLES:
        report.append(("sample", name, storage.count_csv_sample(spark, f"{sample}/{name}", current[name].schema)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the chain under the job's output folder and return the written tables."""
    return nightly_refresh(spark, source_dir, output_root(spark, source_dir, "refresh"))
