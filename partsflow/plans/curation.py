"""Stage and curated layers.

*Stage* lands each raw export with trimmed headers, null tokens turned into NULL and one
type chosen per column. *Curate* turns every column into text with acute vowels folded
and line feeds deleted, in values and headers alike. Both are single projections per
table (no shuffle); type choice costs one aggregate per table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsflow.functions.text import curate_name, curate_text
from partsflow.operators.columns import quoted, rename_headers, trim_headers
from partsflow.operators.partitioning import spread
from partsflow.sources import delimited, exports, storage

T_ = TypeVar("T_")

# Text values read as NULL when staging an export (the tokens pandas treats as missing).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Reported names of types whose Spark name says more than the exports do.
TYPE_NAMES = {"timestamp_ntz": "timestamp"}

_BIGINT_PATTERN = r"^[+-]?[0-9]+\z"
_DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# Tables processed at the same time; each is its own set of Spark jobs.
TABLE_WORKERS = 4


def for_each_table(fn: Callable[[str], T_], names: list[str], workers: int = TABLE_WORKERS) -> list[T_]:
    """``fn`` over table names, submitted from a few threads, results in input order.

    The tables are independent, so their jobs can share the cluster: small tables no
    longer wait for large ones, and a failure in any table is raised.
    """
    if len(names) <= 1 or workers <= 1:
        return [fn(n) for n in names]
    with ThreadPoolExecutor(max_workers=min(workers, len(names))) as pool:
        return list(pool.map(fn, names))


# Exports that grow with the business; when one arrives in few splits it is spread
# over the cluster before per-row work. Dimensions stay in their own few files.
GROWING_EXPORTS = (exports.ORDER_LINES, exports.FACTS)


def source_table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """``tables[name]``, spread over the cluster when it is a growing export."""
    df = tables[name]
    return spread(df) if name in GROWING_EXPORTS else df


# --------------------------------------------------------------------------- stage

def null_tokens_to_null(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace text values equal to a null token with NULL; other types pass through."""
    token_list = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = quoted(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(token_list), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def column_type_stats(df: DataFrame, known: Collection[str] = ()) -> dict[str, dict[str, int]]:
    """Count, per column, NULLs and the non-NULL values that read as each type.

    One aggregate over the table; only a handful of numbers per column reach the driver.
    Of columns in ``known``, whose type is settled, only the NULLs are counted.
    """
    guessed = [isinstance(f.dataType, T.StringType) and f.name not in known for f in df.schema.fields]
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = quoted(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if guessed[i]:
            t = F.trim(c)
            aggs += [
                F.count(c).alias(f"v{i}"),
                F.count_if(t.rlike(_BIGINT_PATTERN) & t.try_cast("bigint").isNotNull()).alias(f"i{i}"),
                F.count_if(t.rlike(_DOUBLE_PATTERN) & t.try_cast("double").isNotNull()).alias(f"d{i}"),
                F.count_if((F.length(t) <= 5) & F.lower(t).isin("true", "false")).alias(f"b{i}"),
            ]
    row = df.agg(*aggs).first()
    stats: dict[str, dict[str, int]] = {}
    for i, field in enumerate(df.schema.fields):
        s = {"nulls": row[f"n{i}"]}
        if guessed[i]:
            s.update(values=row[f"v{i}"], bigint=row[f"i{i}"], double=row[f"d{i}"], boolean=row[f"b{i}"])
        stats[field.name] = s
    return stats


def choose_type(stat: Mapping[str, int]) -> str:
    """bigint, else double, else boolean, else string; an all-NULL column is double."""
    values = stat["values"]
    if values > 0 and stat["bigint"] == values:
        return "bigint"
    if stat["double"] == values:
        return "double"
    if stat["boolean"] == values:
        return "boolean"
    return "string"


def _typed(c: Column, stage_type: str) -> Column:
    if stage_type == "bigint":
        return F.trim(c).try_cast("bigint")
    if stage_type == "double":
        return F.trim(c).try_cast("double")
    if stage_type == "boolean":
        return F.lower(F.trim(c)) == F.lit("true")
    return c


def stage_table(
    df: DataFrame,
    tokens: Iterable[str] = NULL_TOKENS,
    text_columns: Iterable[str] = (),
    types: Mapping[str, str] | None = None,
) -> tuple[DataFrame, list[tuple[str, str, int]]]:
    """Trim headers, map null tokens to NULL and give every text column one type.

    Columns listed in ``text_columns`` stay text (identifiers such as card numbers whose
    leading zeros matter); columns in ``types`` get the caller's type (``bigint``,
    ``double``, ``boolean`` or ``string``) instead of an inferred one, with values that
    do not fit becoming NULL. Already typed columns keep their type. Returns the staged
    DataFrame and ``(column_name, stage_type, null_count)`` per column.
    """
    keep_text = set(text_columns)
    given = dict(types or {})
    cleaned = null_tokens_to_null(trim_headers(df), tokens)
    stats = column_type_stats(cleaned, keep_text | given.keys())
    report = []
    cols = []
    for field in cleaned.schema.fields:
        s = stats[field.name]
        if isinstance(field.dataType, T.StringType):
            if field.name in given:
                stage_type = given[field.name]
            elif field.name in keep_text:
                stage_type = "string"
            else:
                stage_type = choose_type(s)
        else:
            stage_type = TYPE_NAMES.get(field.dataType.simpleString(), field.dataType.simpleString())
        cols.append(_typed(quoted(field.name), stage_type).alias(field.name))
        report.append((field.name, stage_type, int(s["nulls"])))
    return cleaned.select(*cols), report


STAGE_REPORT_SCHEMA = "table_name string, column_name string, stage_type string, null_count bigint"


def stage_exports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stage_root: str,
    text_columns: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Stage every table in ``tables`` under ``stage_root/<name>`` and report the types."""
    def stage_one(name: str) -> list[tuple[str, str, str, int]]:
        staged, report = stage_table(source_table(tables, name), text_columns=(text_columns or {}).get(name, ()))
        storage.write_table(staged, f"{stage_root}/{name}")
        return [(name, col, typ, nulls) for col, typ, nulls in report]

    rows = [row for part in for_each_table(stage_one, list(tables)) for row in part]
    return spark.createDataFrame(rows, STAGE_REPORT_SCHEMA)


def run_stage_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the seven exports found in ``source_dir`` into the job's stage folder."""
    from partsflow.session import output_root

    tables = {name: exports.read_export(spark, source_dir, name) for name in exports.EXPORTS}
    return stage_exports(spark, tables, output_root(spark, source_dir, "stage"))


#: Columns of text exports whose leading zeros count, beside every ``*_id``.
TEXT_IDENTIFIERS = ("sku", "telefono", "numero_tarjeta")
#: Columns of text exports with a fixed type, by export.
FIXED_TYPES = {exports.FACTS: {"valor": "double"}}
DELIMITED_REPORT_SCHEMA = (
    "table_name string, column_name string, stage_type string, row_count bigint, null_count bigint, characters bigint"
)


def stage_delimited_exports(
    spark: SparkSession, source_dir: str, stage_root: str, names: Iterable[str] = exports.EXPORTS, sep: str = "|",
    multi_line: bool = True,
) -> DataFrame:
    """Stage the text exports ``<source_dir>/<name>.csv``, each a file or a folder of files.

    Identifiers stay text. Without ``multi_line``, for exports whose values hold no line feeds, a large
    file is read by many tasks. Returns one row per column, measured on the written tables:
    type, rows, NULLs and, for text, the number of characters in all values together.
    """
    def stage_one(name: str) -> list[tuple]:
        raw = trim_headers(delimited.read_delimited(spark, f"{source_dir.rstrip('/')}/{name}.csv", sep=sep, multi_line=multi_line))
        as_text = [c for c in raw.columns if c in TEXT_IDENTIFIERS or c.endswith("_id")]
        staged, report = stage_table(raw, text_columns=as_text, types=FIXED_TYPES.get(name))
        written = storage.write_and_read(spark, staged, f"{stage_root.rstrip('/')}/{name}")
        measures = [F.count(F.lit(1)).alias("rows")]
        for i, (column, stage_type, _) in enumerate(report):
            measures.append(F.count_if(quoted(column).isNull()).alias(f"n{i}"))
            if stage_type == "string":
                measures.append(F.coalesce(F.sum(F.char_length(quoted(column))), F.lit(0)).alias(f"c{i}"))
        found = written.agg(*measures).first().asDict()
        return [
            (name, column, stage_type, found["rows"], found[f"n{i}"], found.get(f"c{i}"))
            for i, (column, stage_type, _) in enumerate(report)
        ]

    rows = [row for part in for_each_table(stage_one, list(names)) for row in part]
    return spark.createDataFrame(rows, DELIMITED_REPORT_SCHEMA)


# --------------------------------------------------------------------------- curate

def curate_table(df: DataFrame) -> DataFrame:
    """Every column as text with acute vowels folded and line feeds deleted.

    Headers get the same cleaning; two headers that become equal are an error. Numbers
    print as Spark casts them (``12.0``), timestamps as ``yyyy-MM-dd HH:mm:ss[.f]``.
    Nested columns are rejected. One projection, so the rows never shuffle.
    """
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"column {field.name!r} is nested ({field.dataType.simpleString()})")
    renamed = rename_headers(df, curate_name, "curating")
    return renamed.select(
        *[curate_text(quoted(new).cast("string")).alias(new) for new in renamed.columns]
    )


CURATE_REPORT_SCHEMA = "table_name string, row_count bigint, column_names array<string>"


def curate_tables(spark: SparkSession, tables: Mapping[str, DataFrame], curated_root: str) -> DataFrame:
    """Curate every table into ``curated_root/<name>`` and report rows and headers.

    Row counts come from the written tables' own Parquet footers, so the rows are not
    computed twice.
    """
    def curate_one(name: str) -> tuple[str, int, list[str]]:
        curated = curate_table(source_table(tables, name))
        path = f"{curated_root}/{name}"
        storage.write_table(curated, path)
        return (name, spark.read.parquet(path).count(), list(curated.columns))

    return spark.createDataFrame(for_each_table(curate_one, list(tables)), CURATE_REPORT_SCHEMA)


def run_curate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the seven exports of ``source_dir`` (Parquet stage tables)."""
    from partsflow.session import output_root

    tables = {name: exports.read_export(spark, source_dir, name) for name in exports.EXPORTS}
    return curate_tables(spark, tables, output_root(spark, source_dir, "curated"))


def read_curated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An export read from ``source_dir`` and curated on the fly (a projection)."""
    return curate_table(exports.read_export(spark, source_dir, name))
