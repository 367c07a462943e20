"""Data-quality reports over the raw exports: quarantine of unusable order lines,
orphan keys, re-exported copies, malformed addresses, branch codes, tier prices and
dates, and a profile of every column.

They read the raw text (no curation) unless a report says otherwise, so what they flag
is exactly what the export delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partsflow.functions.fields import prefix_before, range_bounds, split_address
from partsflow.functions.parsing import PRICE_PATTERN, iso_date, lenient_int, price_decimal
from partsflow.functions.text import curate_text
from partsflow.operators.columns import quoted
from partsflow.operators.pairs import pairs_within_groups
from partsflow.operators.partitioning import spread
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import (
    BRANCHES, CUSTOMERS, EXPORTS, ORDER_LINE_COLUMNS, ORDER_LINES, PRICE_TIERS, PRODUCT_DETAIL,
    read_export,
)

POSTAL_CODE_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"
BRANCH_CODE_PATTERN = r"^[A-Za-z]{3,}-"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


# ----------------------------------------------------------------- order lines

def quarantine_reasons(lines: DataFrame) -> Column:
    """Array of reasons a raw order line is unusable, in a fixed order; empty when clean."""
    units = lenient_int(F.col("cantidad"))
    price = F.trim(F.col("precio"))

    def bad_date(c: str, nullable: bool) -> Column:
        unreadable = iso_date(F.col(c)).isNull()
        return F.col(c).isNotNull() & unreadable if nullable else unreadable

    checks = [
        ("cliente_id", F.col("cliente_id").isNull()),
        ("sku", F.col("sku").isNull()),
        ("cantidad", F.coalesce(units < 1, F.lit(True))),
        ("precio", ~F.coalesce(price.rlike(PRICE_PATTERN) & (price_decimal(F.col("precio")) > 0), F.lit(False))),
        ("fecha_orden", bad_date("fecha_orden", nullable=False)),
        ("fecha_envio", bad_date("fecha_envio", nullable=True)),
        ("fecha_entrega", bad_date("fecha_entrega", nullable=True)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def tag_order_lines(lines: DataFrame) -> DataFrame:
    """The nine raw columns plus ``reasons`` (empty array for a clean line)."""
    return lines.select(*ORDER_LINE_COLUMNS, quarantine_reasons(lines).alias("reasons"))


def split_order_lines(lines: DataFrame, target: str) -> None:
    """Write clean and quarantined lines in one pass, as partitions of one table.

    ``target/quarantined=false`` holds the clean lines and ``quarantined=true`` the
    rest with their reasons, so the input is read and checked once. Each task keeps a file
    open for both, as sorting the lines by partition would hold its whole input in memory.
    """
    conf = lines.sparkSession.conf
    writers = conf.get(OPEN_FILES_CONF)
    tagged = tag_order_lines(spread(lines)).withColumn("quarantined", F.size("reasons") > 0)
    conf.set(OPEN_FILES_CONF, 2)
    try:
        storage.write_table(tagged, target, partition_by=["quarantined"])
    finally:
        conf.set(OPEN_FILES_CONF, writers)


def read_clean_lines(spark: SparkSession, target: str) -> DataFrame:
    """The clean order lines of a split (the nine input columns)."""
    tagged = spark.read.parquet(target)
    return tagged.where(~F.col("quarantined").cast("boolean")).select(*ORDER_LINE_COLUMNS)


def read_quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined order lines of a split, with their reasons."""
    tagged = spark.read.parquet(target)
    return tagged.where(F.col("quarantined").cast("boolean")).select(*ORDER_LINE_COLUMNS, "reasons")


def run_quarantine_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the order lines and return the quarantined ones with their reasons."""
    target = f"{output_root(spark, source_dir, 'quality')}/ordenes_revisadas"
    split_order_lines(read_export(spark, source_dir, ORDER_LINES), target)
    return read_quarantined_lines(spark, target)


def dedup_order_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct order line (NULL equal to NULL) with its number of copies.

    Few lines have copies, so counting ahead of the shuffle would only hold a whole input split in
    memory. The lines are dealt out first, and each task counts a small share of them.
    """
    return lines.repartition(*ORDER_LINE_COLUMNS).groupBy(*ORDER_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def run_dedup_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    target = f"{output_root(spark, source_dir, 'quality')}/ordenes_unicas"
    return storage.write_and_read(spark, dedup_order_lines(read_export(spark, source_dir, ORDER_LINES)), target)


def repeated_sku_orders(lines: DataFrame) -> DataFrame:
    """(orden_id, sku) pairs on two or more lines, with their count of distinct lines."""
    per_version = (
        lines.where(F.col("sku").isNotNull())
        .groupBy(*ORDER_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_version.groupBy("orden_id", "sku")
        .agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .where(F.col("lines") >= 2)
    )


def order_size_histogram(lines: DataFrame) -> DataFrame:
    """How many orders have 1, 2, ... rows (repeats included)."""
    sizes = lines.groupBy("orden_id").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("orders")).select(
        "size", "orders", (F.col("size") * F.col("orders")).cast("bigint").alias("lines")
    )


def delivery_lead_times(lines: DataFrame) -> DataFrame:
    """Per branch: lines, delivered lines, mean and max days from order to delivery,
    and deliveries recorded before shipping."""
    ordered = iso_date(F.col("fecha_orden"))
    shipped = iso_date(F.col("fecha_envio"))
    delivered = iso_date(F.col("fecha_entrega"))
    lead = F.date_diff(delivered, ordered)
    return lines.groupBy("sucursal_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(lead).alias("delivered"),
        F.avg(lead).cast("double").alias("avg_days"),
        F.max(lead).cast("int").alias("max_days"),
        F.count_if(delivered < shipped).alias("early_deliveries"),
    )


def branch_fulfilment_sla(lines: DataFrame, promised_days: int = 7) -> DataFrame:
    """Per branch and month of the order date: how many lines were delivered on time.

    ``delivered`` counts lines with readable order and delivery dates; ``on_time`` those
    delivered between 0 and ``promised_days`` days after the order; ``undated`` lines
    with a readable order date but no readable delivery date. ``on_time_share`` is
    on-time over delivered lines (NULL when none). Month is NULL for unreadable order
    dates.
    """
    ordered = iso_date(F.col("fecha_orden"))
    delivered = iso_date(F.col("fecha_entrega"))
    lead = F.date_diff(delivered, ordered)
    return (
        lines.groupBy("sucursal_id", F.trunc(ordered, "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(lead).alias("delivered"),
            F.count_if((lead >= 0) & (lead <= promised_days)).alias("on_time"),
            F.count_if(ordered.isNotNull() & delivered.isNull()).alias("undated"),
        )
        .withColumn(
            "on_time_share",
            F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered")).cast("double"),
        )
    )


def delivery_date_anomalies(lines: DataFrame) -> DataFrame:
    """Lines whose dates are unreadable or run backwards, with the first issue found."""
    names = ["fecha_orden", "fecha_envio", "fecha_entrega"]
    parsed = {n: iso_date(F.col(n)) for n in names}
    unreadable = F.lit(False)
    for n in names:
        unreadable = unreadable | (F.col(n).isNotNull() & parsed[n].isNull())
    issue = (
        F.when(unreadable, F.lit("unreadable"))
        .when(parsed["fecha_envio"] < parsed["fecha_orden"], F.lit("ship_before_order"))
        .when(parsed["fecha_entrega"] < parsed["fecha_envio"], F.lit("delivery_before_ship"))
    )
    return (
        lines.select("orden_id", "sku", *names, issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def orphan_keys_report(
    lines: DataFrame, branches: DataFrame, customers: DataFrame, tiers: DataFrame, detail: DataFrame
) -> DataFrame:
    """Per dimension: NULL keys, orphan lines and keys, and dimension keys never used.

    The order lines are read once: each line emits its four (dimension, key) pairs and
    one aggregation (partial counts per task) gives line counts per key. That small
    table is then matched with the distinct keys of the four dimensions.
    """
    dims = [
        ("sucursal", "sucursal_id", branches, "sucursal_id"),
        ("cliente", "cliente_id", customers, "cliente_id"),
        ("tier", "sku", tiers, "sku"),
        ("detalle", "sku", detail, "sku"),
    ]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("key")) for d, c, _, _ in dims])
    line_keys = (
        lines.select(F.inline(pairs))
        .groupBy("dimension", "key")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    dim_keys = None
    for d, _, table, col in dims:
        k = table.select(F.lit(d).alias("dimension"), F.col(col).alias("key")).where(F.col("key").isNotNull())
        dim_keys = k if dim_keys is None else dim_keys.unionByName(k)
    dim_keys = dim_keys.distinct().withColumn("known", F.lit(True))
    both = line_keys.join(dim_keys, ["dimension", "key"], "full")
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    report = both.groupBy("dimension").agg(
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n_lines"))), F.lit(0)).cast("bigint").alias("null_lines"),
        F.coalesce(F.sum(F.when(orphan, F.col("n_lines"))), F.lit(0)).cast("bigint").alias("orphan_lines"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("known") & F.col("n_lines").isNull()).alias("unused_keys"),
    )
    return report


# ----------------------------------------------------------------- dimensions

def invalid_customer_addresses(customers: DataFrame) -> DataFrame:
    """Customer rows whose address yields no well-formed postal code or no state."""
    postal, state, _ = split_address(curate_text(F.col("direccion")))
    return (
        customers.select(
            "cliente_id", F.col("direccion").alias("direccion_original"),
            postal.alias("codigo_postal"), state.alias("estado"),
        )
        .where(
            F.col("codigo_postal").isNull()
            | ~F.col("codigo_postal").rlike(POSTAL_CODE_PATTERN)
            | (F.col("estado") == "")
        )
    )


def branch_name_anomalies(branches: DataFrame) -> DataFrame:
    """Branches whose curated name lacks a code of three or more letters before a hyphen."""
    name = curate_text(F.col("sucursal"))
    return (
        branches.select("sucursal_id", name.alias("sucursal"), prefix_before(name, "-").alias("estado"))
        .where(F.col("sucursal").isNull() | ~F.col("sucursal").rlike(BRANCH_CODE_PATTERN))
    )


def tier_price_anomalies(tiers: DataFrame) -> DataFrame:
    """SKUs with unreadable tier rows or a unit price that does not fall as tiers rise.

    ``bad_pairs`` counts pairs of readable rows with different lower bounds where the
    row with the larger bound is not cheaper. Rows are first reduced to distinct
    (sku, lower bound, price) with a multiplicity, and those are paired within each SKU
    by ``pairs_within_groups``, which splits a SKU with very many tiers over many tasks.
    """
    low, _ = range_bounds(F.col("escala"))
    rows = tiers.select("sku", low.alias("lo"), price_decimal(F.col("precio")).alias("price"))
    per_sku = rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("tier_rows"),
        F.count_if(F.col("lo").isNull() | F.col("price").isNull()).alias("unreadable_rows"),
    )
    readable = (
        rows.where(F.col("lo").isNotNull() & F.col("price").isNotNull())
        .groupBy("sku", "lo", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = pairs_within_groups(readable, "sku", ["lo", "price", "n"])
    # In each pair a_lo <= b_lo, since rows are ordered by (lo, price, n).
    bad = (
        pairs.where((F.col("b_lo") > F.col("a_lo")) & (F.col("b_price") >= F.col("a_price")))
        .groupBy("sku")
        .agg(F.sum(F.col("a_n") * F.col("b_n")).cast("bigint").alias("bad_pairs"))
    )
    return (
        per_sku.join(bad, "sku", "left")
        .select("sku", "tier_rows", "unreadable_rows", F.coalesce("bad_pairs", F.lit(0)).cast("bigint").alias("bad_pairs"))
        .where((F.col("unreadable_rows") > 0) | (F.col("bad_pairs") > 0))
    )


# ----------------------------------------------------------------- profile

PROFILE_SCHEMA = (
    "table_name string, column_name string, rows bigint, null_count bigint, "
    "empty_count bigint, distinct_count bigint, max_chars int"
)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings, distinct non-NULL values, longest text.

    The table is read once and turned into (column, value) pairs; one aggregation with
    a single distinct count per column gives every figure. Values are compared in their
    text form, which is exact for every type (a signed zero is folded first).
    """
    entries = []
    for i, field in enumerate(df.schema.fields):
        is_text = isinstance(field.dataType, T.StringType)
        c = quoted(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            # As values, 0.0 and -0.0 are one number; give them one text form.
            c = F.when(c == 0, F.lit(0).cast(field.dataType)).otherwise(c)
        entries.append(
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(field.name).alias("column_name"),
                F.lit(is_text).alias("is_text"),
                c.cast("string").alias("v"),
            )
        )
    long = df.select(F.inline(F.array(*entries)))
    return (
        long.groupBy("pos", "column_name", "is_text")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("v").isNull()).alias("null_count"),
            F.count_if(F.col("is_text") & (F.col("v") == "")).alias("empty_count"),
            F.count_distinct("v").alias("distinct_count"),
            F.max(F.when(F.col("is_text"), F.char_length("v"))).cast("int").alias("max_chars"),
        )
        .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "null_count",
                "empty_count", "distinct_count", "max_chars")
    )


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name in EXPORTS:
        p = column_profile(name, read_export(spark, source_dir, name))
        out = p if out is None else out.unionByName(p)
    return out


# ----------------------------------------------------------------- entry points

def run_repeated_sku_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_sku_orders(read_export(spark, source_dir, ORDER_LINES))


def run_order_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_size_histogram(read_export(spark, source_dir, ORDER_LINES))


def run_delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_lead_times(read_export(spark, source_dir, ORDER_LINES))


def run_branch_fulfilment_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_fulfilment_sla(read_export(spark, source_dir, ORDER_LINES))


def run_delivery_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_date_anomalies(read_export(spark, source_dir, ORDER_LINES))


def run_orphan_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_keys_report(
        read_export(spark, source_dir, ORDER_LINES),
        read_export(spark, source_dir, BRANCHES),
        read_export(spark, source_dir, CUSTOMERS),
        read_export(spark, source_dir, PRICE_TIERS),
        read_export(spark, source_dir, PRODUCT_DETAIL),
    )


def run_invalid_customer_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_customer_addresses(read_export(spark, source_dir, CUSTOMERS))


def run_branch_name_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_name_anomalies(read_export(spark, source_dir, BRANCHES))


def run_tier_price_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return tier_price_anomalies(read_export(spark, source_dir, PRICE_TIERS))
