"""Customer reports: order spans, RFM, cohorts, running spend, missing and conflicting
customers, identity clusters and behaviour segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.parsing import month_start
from partsflow.operators.graph import connected_components
from partsflow.operators.prefix import BUCKET_COLUMN, bucketed_running_total, range_buckets
from partsflow.plans.lines import MONEY, line_values, money_sum
from partsflow.session import checkpoint_dir
from partsflow.sources.exports import CUSTOMER_COLUMNS, CUSTOMERS, ORDER_LINES, read_export

WALK_IN_CUSTOMER = "CL-000GENERAL"
# The exports end on 2022-01-01; RFM recency is measured from the next day.
RFM_REFERENCE_DAY = dt.date(2022, 1, 2)


def customer_order_span(lines: DataFrame) -> DataFrame:
    """Per customer id on the order lines: first/last order date, orders, lines, revenue."""
    return (
        line_values(lines)
        .where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count_distinct("orden_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            money_sum("amount").alias("revenue"),
        )
    )


def rfm_metrics(lines: DataFrame, as_of: dt.date = RFM_REFERENCE_DAY) -> DataFrame:
    """Recency (days from the last order date to ``as_of``), frequency and monetary value.

    Only customers with at least one readable order date are returned.
    """
    per_customer = (
        line_values(lines)
        .where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count_distinct("orden_id").alias("frequency"),
            money_sum("amount").alias("monetary"),
        )
        .where(F.col("last_date").isNotNull())
    )
    return per_customer.select(
        "cliente_id",
        F.date_diff(F.lit(as_of), F.col("last_date")).cast("int").alias("recency_days"),
        "frequency",
        F.coalesce(F.col("monetary"), F.lit(0).cast(MONEY)).alias("monetary"),
    )


def customer_cohort_retention(lines: DataFrame, exclude: tuple[str, ...] = (WALK_IN_CUSTOMER,)) -> DataFrame:
    """Monthly cohorts by first purchase month and the customers active in later months."""
    lv = (
        line_values(lines)
        .where(F.col("cliente_id").isNotNull() & F.col("order_date").isNotNull())
        .where(~F.col("cliente_id").isin(list(exclude)))
    )
    active_months = lv.select("cliente_id", month_start(F.col("order_date")).alias("month")).distinct()
    cohorts = active_months.groupBy("cliente_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + (F.month("month") - F.month("cohort"))
    ).cast("int")
    activity = (
        active_months.join(cohorts, "cliente_id")
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return activity.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active")


def running_spend_per_customer(lines: DataFrame) -> DataFrame:
    """Each customer's orders in time order with the running total spent so far.

    An order's date is its earliest readable order date over all its lines; its revenue
    for a customer counts only that customer's lines. The running total is computed per
    range bucket of (customer, order date, order id) plus an offset from the customer's
    earlier buckets, so a customer with a huge number of orders -- even on one day --
    is spread over many tasks.
    """
    lv = line_values(lines)
    first_dates = lv.groupBy("orden_id").agg(F.min("order_date").alias("first_date"))
    per_customer_order = (
        lv.where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id", "orden_id")
        .agg(money_sum("amount").alias("order_revenue"))
        .join(first_dates, "orden_id")
    )
    order = [F.col("first_date").asc_nulls_last(), F.col("orden_id").asc()]
    ranked = bucketed_running_total(
        range_buckets(per_customer_order, "cliente_id", order),
        key="cliente_id",
        bucket=BUCKET_COLUMN,
        order=order,
        value="order_revenue",
        seq_name="seq",
        total_name="running_revenue",
    )
    return ranked.select("cliente_id", "orden_id", "seq", "order_revenue", "running_revenue")


def customers_without_orders(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer ids of the export that no order line names, with their distinct versions."""
    versions = customers.select(*CUSTOMER_COLUMNS).distinct().groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    ordered = lines.select("cliente_id").where(F.col("cliente_id").isNotNull()).distinct()
    return versions.join(ordered, "cliente_id", "left_anti").where(F.col("cliente_id").isNotNull())


def conflicting_customer_versions(customers: DataFrame) -> DataFrame:
    """Customer ids delivered in two or more differing versions (exact copies collapse)."""
    per_version = customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_version.groupBy("cliente_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def customer_identifiers(customers: DataFrame) -> DataFrame:
    """(id, ident): normalised e-mail, 16-digit card and phone digits (10 or more)."""
    email = F.lower(F.trim(F.col("email")))
    digits = F.regexp_replace(F.col("telefono"), "[^0-9]", "")
    idents = F.array(
        F.when(email.contains("@"), F.concat(F.lit("email:"), email)),
        F.when(F.col("numero_tarjeta").rlike(r"^[0-9]{16}\z"), F.concat(F.lit("card:"), F.col("numero_tarjeta"))),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone:"), digits)),
    )
    return (
        customers.select(F.col("cliente_id").alias("id"), F.explode(F.array_compact(idents)).alias("ident"))
        .where(F.col("id").isNotNull())
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Group customer ids linked by a shared e-mail, card or phone, directly or by chain."""
    ids = customers.select(F.col("cliente_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    labels = connected_components(ids, customer_identifiers(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("cliente_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def customer_segments(
    lines: DataFrame, k: int = 4, seed: int = 7, exclude: tuple[str, ...] = (WALK_IN_CUSTOMER,)
) -> DataFrame:
    """Cluster customers into ``k`` behaviour segments from recency, frequency and spend.

    Features are log-scaled and standardised, then clustered with distributed k-means.
    Segments are renumbered by their mean spend (0 = lowest) so labels are stable. Customers
    in ``exclude`` (the walk-in customer stands for many anonymous buyers) get the nearest
    segment but do not shape it. Recency counts from the day after the latest order; it and
    the segment are NULL for a customer without a readable order date.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.sql import Window

    def scaled(name: str) -> Column:
        """Logarithm that also takes negative values, as returns can exceed purchases."""
        value = F.col(name).cast("double")
        return F.signum(value) * F.log1p(F.abs(value))

    checkpoint_dir(lines.sparkSession)
    span = customer_order_span(lines)
    last_day = F.lit(span.agg(F.max("last_date")).first()[0]).cast("date")
    customers = span.select(
        "cliente_id", F.date_diff(F.date_add(last_day, 1), "last_date").alias("recency_days"),
        F.col("orders").alias("frequency"), F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("monetary"),
    )
    features = customers.withColumns({"r": scaled("recency_days"), "f": scaled("frequency"), "m": scaled("monetary")}).checkpoint()
    dated = features.where(F.col("recency_days").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    shaping = ~F.col("cliente_id").isin(list(exclude))
    scored = pipeline.fit(dated.where(shaping)).transform(dated)
    order = scored.where(shaping).groupBy("cluster").agg(F.avg("m").alias("mean_m"), F.avg("r").alias("mean_r"))
    renumber = order.select(
        "cluster", (F.row_number().over(Window.orderBy("mean_m", F.col("mean_r").desc())) - 1).alias("segment")
    )
    columns = ["cliente_id", "recency_days", "frequency", "monetary"]
    return (
        scored.join(renumber, "cluster", "left").select(*columns, F.col("segment").cast("int").alias("segment"))
        .unionByName(features.where(F.col("recency_days").isNull()).select(*columns, F.lit(None).cast("int").alias("segment")))
    )


# ----------------------------------------------------------------- entry points

def repurchase_survival(lines: DataFrame, until: dt.date = dt.date(2022, 1, 2), exclude: tuple[str, ...] = (WALK_IN_CUSTOMER,)) -> DataFrame:
    """How long customers take to order again, counting those who haven't by ``until``.

    One row per number of days after which someone did: customers ``at_risk`` (still waiting and still
    observed), ``reordered``, and ``waiting_share``, the estimated share without a second order.
    """
    dated = line_values(lines).where(F.col("cliente_id").isNotNull() & ~F.col("cliente_id").isin(list(exclude)) & (F.col("order_date") <= until))
    days = dated.groupBy("cliente_id").agg(F.sort_array(F.collect_set("order_date")).alias("dates"))  # as many as the calendar has at most
    again = F.size("dates") > 1
    waits = days.select(F.date_diff(F.when(again, F.get("dates", F.lit(1))).otherwise(F.lit(until)), F.get("dates", F.lit(0))).alias("days"), again.cast("int").alias("again"))
    counts = waits.groupBy("days").agg(F.count("*").alias("n"), F.sum("again").alias("reordered"))
    # One row per number of days is left.
    table = counts.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("reordered > 0")
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return table.select("days", "at_risk", "reordered", share.alias("waiting_share"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, ORDER_LINES)


def run_customer_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_span(_lines(spark, source_dir))


def run_repurchase_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return repurchase_survival(_lines(spark, source_dir))


def run_rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_metrics(_lines(spark, source_dir))


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(_lines(spark, source_dir))


def run_running_spend_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_spend_per_customer(_lines(spark, source_dir))


def run_customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_without_orders(read_export(spark, source_dir, CUSTOMERS), _lines(spark, source_dir))


def run_conflicting_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_customer_versions(read_export(spark, source_dir, CUSTOMERS))


def run_customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_clusters(read_export(spark, source_dir, CUSTOMERS))


def run_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(_lines(spark, source_dir))
