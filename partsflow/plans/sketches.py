"""Approximate reports: cheap enough to run over the whole history.

* Distinct customers per branch and month use one sketch per group, which counts small
  groups almost exactly and large ones within about 1%, in a single pass.
* Revenue quantiles per state use ``percentile_approx`` (a mergeable quantile summary)
  with rank error 1/``accuracy``.
* Heavy-hitter SKUs are counted exactly: the per-SKU count table is as small as the
  catalogue and partial aggregation keeps the shuffle to one row per SKU per task, so a
  sketch would save nothing and only add error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.parsing import iso_date, month_start
from partsflow.plans.lines import line_values, money_sum
from partsflow.plans.sales import branch_state_lookup
from partsflow.sources.exports import BRANCHES, ORDER_LINES, read_export

DISTINCT_LOG_SIZE = 14  # a sketch has two to this power cells at most
QUANTILE_ACCURACY = 1000


def approx_distinct_customers_by_branch_month(lines: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct non-NULL customers per (branch, month of order date)."""
    month = month_start(iso_date(F.col("fecha_orden"))).alias("month")
    sketch = F.hll_sketch_agg("cliente_id", log_size)
    return lines.groupBy("sucursal_id", month).agg(F.hll_sketch_estimate(sketch).alias("customers_est"))


def approx_order_revenue_quantiles(
    lines: DataFrame, branches: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per branch state.

    An order's state is that of the smallest branch id among its lines. Orders without
    revenue are left out; each returned value is the revenue of one of the orders.
    """
    orders = (
        line_values(lines)
        .groupBy("orden_id")
        .agg(money_sum("amount").alias("revenue"), F.min("sucursal_id").alias("sucursal_id"))
        .where(F.col("revenue").isNotNull())
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.join(branch_state_lookup(branches), "sucursal_id", "left")
        .groupBy("estado")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "estado", "orders",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def approx_sku_heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs on at least ``share`` of the order lines that name a SKU, with line counts."""
    named = lines.select("sku").where(F.col("sku").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    return (
        named.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("lines_est"))
        .where(F.col("lines_est") >= F.lit(share) * total)
    )


def run_approx_distinct_customers_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_branch_month(read_export(spark, source_dir, ORDER_LINES))


def run_approx_order_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_revenue_quantiles(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, BRANCHES)
    )


def run_approx_sku_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_sku_heavy_hitters(read_export(spark, source_dir, ORDER_LINES))
