"""Catalogue and product reports: unsold SKUs, stock per category, price deviations,
SKUs bought together, rolling units per SKU and a monthly demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.fields import range_bounds
from partsflow.functions.parsing import lenient_int, month_start, price_decimal
from partsflow.functions.text import curate_text
from partsflow.operators.pairs import pairs_within_groups
from partsflow.plans.lines import line_values
from partsflow.sources.exports import CATEGORIES, ORDER_LINES, PRICE_TIERS, read_export


def products_without_sales(tiers: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue SKUs that no order line names, with tier count, stock and category."""
    per_sku = tiers.groupBy("sku").agg(
        F.count(F.lit(1)).alias("tiers"),
        F.max(lenient_int(F.col("stock"))).alias("stock"),
        F.min("categoria_id").alias("categoria_id"),
    )
    sold = lines.select("sku").where(F.col("sku").isNotNull()).distinct()
    return per_sku.where(F.col("sku").isNotNull()).join(sold, "sku", "left_anti")


def stock_by_category(tiers: DataFrame, categories: DataFrame) -> DataFrame:
    """Units in stock per category, each SKU counted once.

    A SKU's stock is the largest readable stock over its tier rows; it belongs to each
    distinct category of its rows.
    """
    sku_stock = tiers.groupBy("sku").agg(F.max(lenient_int(F.col("stock"))).alias("stock"))
    sku_categories = tiers.select("sku", "categoria_id").distinct()
    per_category = (
        sku_categories.join(sku_stock, "sku", "left")
        .groupBy("categoria_id")
        .agg(F.count_distinct("sku").alias("skus"), F.sum("stock").alias("stock"))
    )
    labels = categories.select(
        "categoria_id", F.lit(True).alias("known"), curate_text(F.col("categoria")).alias("categoria")
    )
    return per_category.join(labels, "categoria_id", "left").select(
        "categoria_id", "skus", "stock", F.coalesce(F.col("known"), F.lit(False)).alias("known"), "categoria"
    )


def list_price_deviation(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Order lines charged a unit price other than the list price of their tier.

    The list price depends only on (sku, units), so it is resolved once per distinct
    pair -- a small table -- and then joined back to the lines. Pairs matching zero or
    several distinct list prices are skipped. ``diff_pct`` is NULL for a list price of zero
    and for a deviation too large for its type.
    """
    lv = line_values(lines).where(F.col("units").isNotNull() & F.col("price").isNotNull())
    low, high = range_bounds(F.col("escala"))
    tier_rows = tiers.select(
        F.col("sku").alias("t_sku"), low.alias("lo"), high.alias("hi"),
        price_decimal(F.col("precio")).alias("list_price"),
    )
    pairs = lv.select("sku", "units").distinct()
    matched = (
        pairs.join(
            tier_rows,
            (F.col("sku") == F.col("t_sku"))
            & F.col("lo").isNotNull()
            & (F.col("lo") <= F.col("units"))
            & (F.col("hi").isNull() | (F.col("units") <= F.col("hi"))),
        )
        .groupBy("sku", "units")
        .agg(F.count_distinct("list_price").alias("n_prices"), F.min("list_price").alias("list_price"))
        .where(F.col("n_prices") == 1)
        .drop("n_prices")
    )
    diff = F.round(F.try_divide(F.lit(100) * (F.col("price") - F.col("list_price")), F.col("list_price")), 2)
    return (
        lv.join(matched, ["sku", "units"])
        .where(F.col("price") != F.col("list_price"))
        .select(
            "orden_id", "sku", "units", F.col("price").cast("decimal(12,2)").alias("price"),
            F.col("list_price").cast("decimal(12,2)").alias("list_price"),
            diff.try_cast("decimal(10,2)").alias("diff_pct"),
        )
    )


def basket_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of different SKUs bought in the same order, held by ``min_orders``+ orders.

    A pair can only reach ``min_orders`` if each of its SKUs does, so baskets are first
    cut down to SKUs that appear in at least ``min_orders`` orders (an aggregation with
    partial counts per task). The remaining SKUs are paired within each order by
    ``pairs_within_groups``, which splits a very large basket over many tasks.
    """
    baskets = lines.select("orden_id", "sku").where(F.col("sku").isNotNull()).distinct()
    frequent = (
        baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("sku")
    )
    kept = baskets.join(frequent, "sku", "left_semi")
    pairs = (
        pairs_within_groups(kept, "orden_id", ["sku"])
        .groupBy(F.col("a_sku").alias("sku_a"), F.col("b_sku").alias("sku_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    n_baskets = baskets.select(F.count_distinct("orden_id")).scalar()
    return pairs.select("sku_a", "sku_b", "orders", (F.col("orders") / n_baskets).cast("double").alias("support"))


def sku_daily_units(lines: DataFrame) -> DataFrame:
    """Units per (sku, order date) over lines with SKU, units and date."""
    return (
        line_values(lines)
        .where(F.col("sku").isNotNull() & F.col("units").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("sku", F.col("order_date").alias("day"))
        .agg(F.sum("units").alias("units_day"))
    )


def sku_rolling_7day_units(lines: DataFrame) -> DataFrame:
    """Per SKU and selling day, units that day and over the 7 days ending that day.

    The window runs over one row per (sku, day), so even the best-selling SKU has at
    most one row per calendar day in its window partition.
    """
    daily = sku_daily_units(lines)
    w = Window.partitionBy("sku").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("sku", "day", "units_day", F.sum("units_day").over(w).alias("units_7d"))


FORECAST_SCHEMA = (
    "sku string, forecast_month date, units_forecast double, last_month_units bigint, history_months int"
)


def demand_forecast_sku_month(lines: DataFrame, smoothing: float = 0.2) -> DataFrame:
    """Units per SKU for the next month, by exponentially weighted monthly history.

    The forecast month is the month of the latest order date when that date is not the
    last day of its month (the month is still running), else the month after it; the
    history is every month before it, from the SKU's first selling month, with months
    without sales counted as zero. The forecast weights every month by
    ``(1 - smoothing) ** age``: simple exponential smoothing in closed form. Months without
    sales add nothing to the weighted sum, and the weights of ``n`` months add up to
    ``(1 - (1 - smoothing) ** n) / smoothing``, so one aggregate per SKU does it. Also returns the last history month's units (the naive
    forecast) and the number of history months used.
    """
    lv = line_values(lines).where(
        F.col("sku").isNotNull() & F.col("units").isNotNull() & F.col("order_date").isNotNull()
    )
    # One small job finds the latest order date; the plan then works with constants.
    last_day = lv.agg(F.max("order_date")).first()[0]
    if last_day is None:
        return lv.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    month = last_day.replace(day=1)
    next_month = (month + dt.timedelta(days=32)).replace(day=1)
    running = last_day != next_month - dt.timedelta(days=1)
    forecast_month = F.lit(month if running else next_month)
    history_end = F.add_months(forecast_month, -1)
    monthly = (
        lv.groupBy("sku", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("units").alias("units"))
        .where(F.col("month") <= history_end)
    )
    age = F.months_between(history_end, F.col("month")).cast("int")
    months = F.max(age) + 1
    weights = (1 - F.pow(F.lit(1.0 - smoothing), months)) / smoothing
    return monthly.groupBy("sku").agg(
        (F.sum(F.pow(F.lit(1.0 - smoothing), age) * F.col("units")) / weights).alias("units_forecast"),
        F.sum(F.when(age == 0, F.col("units")).otherwise(0)).alias("last_month_units"),
        months.cast("int").alias("history_months"),
    ).select(
        "sku",
        forecast_month.alias("forecast_month"),
        F.round("units_forecast", 2).alias("units_forecast"),
        "last_month_units",
        "history_months",
    )


# ----------------------------------------------------------------- entry points

def run_products_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_without_sales(read_export(spark, source_dir, PRICE_TIERS), read_export(spark, source_dir, ORDER_LINES))


def run_stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_by_category(read_export(spark, source_dir, PRICE_TIERS), read_export(spark, source_dir, CATEGORIES))


def run_list_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return list_price_deviation(read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, PRICE_TIERS))


def run_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(read_export(spark, source_dir, ORDER_LINES))


def run_sku_rolling_7day_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return sku_rolling_7day_units(read_export(spark, source_dir, ORDER_LINES))


def run_demand_forecast_sku_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand_forecast_sku_month(read_export(spark, source_dir, ORDER_LINES))
