"""Sales reports over order lines: revenue per order, per day, per state, per label,
per make and year, per payment method, and top-k rankings.

All are aggregations with Spark's partial (map-side) aggregation before one shuffle on
the grouping keys, so a hot key such as the online store only sends one partial row per
task. Lines are totalled per join key (branch and month, SKU, customer and order) before
they meet a dimension, and dimensions are reduced to the distinct key/attribute pairs
they contribute, so joins see far fewer rows than there are lines and fan out only as
the report defines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.fields import prefix_before, range_bounds, split_address
from partsflow.functions.parsing import lenient_int, month_start
from partsflow.functions.text import curate_text, normalise_label
from partsflow.plans.lines import line_values, money_sum
from partsflow.sources.exports import (
    BRANCHES, CATEGORIES, CUSTOMERS, ORDER_LINES, PRICE_TIERS, PRODUCT_DETAIL, read_export,
)


# ----------------------------------------------------------------- per order / day

def order_revenue(lines: DataFrame) -> DataFrame:
    """Per order: earliest order date, lines, priced lines, units and exact revenue."""
    return (
        line_values(lines)
        .groupBy("orden_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.count(F.lit(1)).alias("lines"),
            F.count("amount").alias("priced_lines"),
            F.sum("units").alias("units"),
            money_sum("amount").alias("revenue"),
        )
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per order date (NULL for unreadable dates): orders, lines, units, revenue."""
    return (
        line_values(lines)
        .groupBy(F.col("order_date"))
        .agg(
            F.count_distinct("orden_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("units").alias("units"),
            money_sum("amount").alias("revenue"),
        )
    )


# ----------------------------------------------------------------- branch states

def branch_state_lookup(branches: DataFrame) -> DataFrame:
    """``sucursal_id`` with the state code of its curated name, trimmed and upper-cased."""
    return branches.select(
        "sucursal_id",
        F.upper(F.trim(prefix_before(curate_text(F.col("sucursal")), "-"))).alias("estado"),
    )


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_lines"), F.sum("units").alias("n_units"), F.sum("amount").alias("n_amount")]


def _rolled_up() -> list[Column]:
    return [
        F.sum("n_lines").alias("lines"),
        F.sum("n_units").alias("units"),
        money_sum("n_amount").alias("revenue"),
    ]


def sales_by_branch_state_month(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Per (branch state, month): lines, units and revenue. Unknown branches -> NULL state.

    Lines are first totalled per (branch, month), so the join with the branches meets
    one row per branch and month instead of one per line.
    """
    per_branch = line_values(lines).groupBy("sucursal_id", month_start(F.col("order_date")).alias("month")).agg(
        *_totals()
    )
    return (
        per_branch.join(branch_state_lookup(branches), ["sucursal_id"], "left")
        .groupBy("estado", "month")
        .agg(*_rolled_up())
    )


CUBE_KEYS = ["estado", "sucursal_id", "year", "month"]
#: The groupings of the sales cube: place and time level with the columns of CUBE_KEYS that they group by.
CUBE_LEVELS = {
    (place, time): [*CUBE_KEYS[:k], *CUBE_KEYS[2:2 + n]]
    for k, place in enumerate(("all", "estado", "sucursal")) for n, time in enumerate(("all", "year", "month"))
}


def _counted_once(parts: DataFrame, who: str, name: str) -> DataFrame:
    """Per branch and month, for each level of the cube, how many ``who`` are counted there.

    At each level one row of each ``who`` and group stands for it, so these numbers add up to distinct counts.
    """
    rows = parts.where(F.col(who).isNotNull()).select(who, *CUBE_KEYS).distinct().repartition(who)
    # Levels whose columns begin the same order share its sort.
    orders = (CUBE_KEYS, ["year", "month", "estado", "sucursal_id"], ["estado", "year", "month", "sucursal_id"])
    marks = {}
    for order in orders:
        for level, keys in CUBE_LEVELS.items():
            if level not in marks and set(keys) == set(order[:len(keys)]):
                marks[level] = f"{name}_{'_'.join(level)}"
                rest = order[len(keys):]
                first = F.row_number().over(Window.partitionBy(who, *order[:len(keys)]).orderBy(*rest)) == 1 if rest else F.lit(True)
                rows = rows.withColumn(marks[level], first.cast("long"))
    return rows.groupBy(*CUBE_KEYS).agg(*(F.sum(c).alias(c) for c in marks.values()))


def sales_cube(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Sales at three levels of place (all, estado, sucursal) by three of time (all, year, month).

    The level columns tell a total from a group whose state or date is NULL. Everything is first totalled per
    branch and month, distinct orders and customers too, so that only those totals are repeated for the nine combinations.
    """
    parts = line_values(lines).groupBy("sucursal_id", month_start(F.col("order_date")).alias("month"), "orden_id", "cliente_id").agg(*_totals())
    parts = parts.join(branch_state_lookup(branches), ["sucursal_id"], "left").withColumn("year", F.trunc("month", "year"))
    totals = parts.groupBy(*CUBE_KEYS).agg(*(F.sum(c).alias(c) for c in ("n_lines", "n_units", "n_amount")))
    for who, name in (("orden_id", "orders"), ("cliente_id", "customers")):
        totals = totals.unionByName(_counted_once(parts, who, name), allowMissingColumns=True)
    total = lambda key: F.grouping(key) == 1
    level = lambda fine, coarse, names: F.when(total(coarse), "all").when(total(fine), names[0]).otherwise(names[1])
    counts = [f"{name}_{'_'.join(at)}" for name in ("orders", "customers") for at in CUBE_LEVELS]
    cube = totals.groupingSets([[F.col(c) for c in s] for s in CUBE_LEVELS.values()], *CUBE_KEYS).agg(
        level("sucursal_id", "estado", ("estado", "sucursal")).alias("place_level"), level("month", "year", ("year", "month")).alias("time_level"),
        *(F.sum(c).alias(c) for c in counts), *_rolled_up(),
    )
    here = F.concat_ws("_", "place_level", "time_level")
    counted = lambda name: F.coalesce(*(F.when(here == "_".join(at), F.col(f"{name}_{'_'.join(at)}")) for at in CUBE_LEVELS), F.lit(0)).cast("long").alias(name)
    period = F.when(F.col("time_level") == "month", F.col("month")).otherwise(F.col("year"))
    return cube.select("place_level", "time_level", "estado", "sucursal_id", period.alias("period"), counted("orders"), counted("customers"), "lines", "units", "revenue")


def branch_month_revenue(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Revenue per known branch and month, with the branch's state."""
    lv = line_values(lines).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    per_branch = lv.groupBy("sucursal_id", month_start(F.col("order_date")).alias("month")).agg(
        money_sum("amount").alias("revenue")
    )
    return per_branch.join(branch_state_lookup(branches), ["sucursal_id"], "inner")


def branch_rank_in_state_month(lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Rank branches by monthly revenue within their state (1 = highest, no ties).

    The window runs over one row per branch and month, so each window partition is as
    small as the number of branches in a state.
    """
    w = Window.partitionBy("estado", "month").orderBy(F.col("revenue").desc(), F.col("sucursal_id").asc())
    return branch_month_revenue(lines, branches).select(
        "estado", "month", "sucursal_id", "revenue", F.row_number().over(w).alias("rank")
    )


# ----------------------------------------------------------------- customers' attributes

def customer_states(customers: DataFrame) -> DataFrame:
    """Distinct (cliente_id, state) from the split addresses; '' counts as NULL."""
    _, state, _ = split_address(curate_text(F.col("direccion")))
    st = F.upper(F.trim(state))
    return customers.select("cliente_id", F.when(st != "", st).alias("estado")).distinct()


def customer_order_totals(lines: DataFrame) -> DataFrame:
    """Lines and amount per (customer, order): what customer reports join, instead of
    the lines themselves."""
    return line_values(lines).groupBy("cliente_id", "orden_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("n_amount")
    )


def sales_by_customer_state(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer home state: orders, customers, lines and revenue.

    A line counts once under each distinct state of its customer; lines of NULL or
    unknown customers fall under NULL.
    """
    per_order = customer_order_totals(lines)
    joined = per_order.join(customer_states(customers), ["cliente_id"], "left")
    return joined.groupBy("estado").agg(
        F.count_distinct("orden_id").alias("orders"),
        F.count_distinct("cliente_id").alias("customers"),
        F.sum("n_lines").alias("lines"),
        money_sum("n_amount").alias("revenue"),
    )


def payment_method_mix(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per payment method: customers having it, orders, lines and revenue.

    A customer's methods are its distinct trimmed, lower-cased ``metodo_pago`` values. A
    line counts once under each method of its customer, and under NULL when the customer
    is NULL or unknown. ``customers`` counts customer ids in the export with the method,
    which has a row even where none of them ever ordered.
    """
    methods = customers.select("cliente_id", normalise_label(F.col("metodo_pago")).alias("metodo_pago")).distinct()
    by_lines = (
        customer_order_totals(lines)
        .join(methods, ["cliente_id"], "left")
        .groupBy("metodo_pago")
        .agg(
            F.count_distinct("orden_id").alias("orders"),
            F.sum("n_lines").alias("lines"),
            money_sum("n_amount").alias("revenue"),
        )
    )
    holders = methods.groupBy("metodo_pago").agg(F.count_distinct("cliente_id").alias("customers"))
    both = by_lines.unionByName(holders, allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("customers", "orders", "lines")]
    return both.groupBy("metodo_pago").agg(*counts, F.max("revenue").alias("revenue"))


# ----------------------------------------------------------------- products' attributes

def make_year_sales(lines: DataFrame, detail: DataFrame) -> DataFrame:
    """Per (make, model year) of the parts sold: lines, units and revenue."""
    sku_detail = detail.select(
        "sku", curate_text(F.col("marca")).alias("marca"), lenient_int(F.col("year")).alias("year")
    ).distinct()
    per_sku = line_values(lines).groupBy("sku").agg(*_totals())
    return per_sku.join(sku_detail, ["sku"], "left").groupBy("marca", "year").agg(*_rolled_up())


def category_label_pieces(categories: DataFrame) -> DataFrame:
    """(categoria_id, position, label): curated labels split on commas, trimmed, non-empty."""
    pieces = F.filter(
        F.transform(F.split(curate_text(F.col("categoria")), ","), lambda p: F.trim(p)),
        lambda p: p != "",
    )
    return categories.select("categoria_id", F.posexplode(pieces).alias("pos", "label")).select(
        "categoria_id", (F.col("pos") + 1).cast("int").alias("position"), "label"
    )


def sales_by_category_label(lines: DataFrame, tiers: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and revenue per body-style label.

    A line reaches the labels of every distinct category of its SKU's tier rows and adds
    its units and amount once per distinct label; lines that reach none go to NULL. The
    SKU-to-label map is made distinct before it meets the order lines.
    """
    sku_labels = (
        tiers.select("sku", "categoria_id").distinct()
        .join(category_label_pieces(categories).select("categoria_id", "label"), ["categoria_id"], "inner")
        .select("sku", "label")
        .distinct()
    )
    per_sku = line_values(lines).groupBy("sku").agg(*_totals())
    return per_sku.join(sku_labels, ["sku"], "left").groupBy("label").agg(*_rolled_up())


def sku_monthly_sales(lines: DataFrame) -> DataFrame:
    """Per (sku, month of order date): lines, units, revenue and the mean unit price paid.

    The mean unit price is revenue over the units of priced lines, as decimal(18,2)
    rounded half up; NULL when no line of the month is priced.
    """
    lv = line_values(lines).where(F.col("sku").isNotNull())
    per_month = lv.groupBy("sku", month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        money_sum("amount").alias("revenue"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("units"))).alias("priced_units"),
    )
    unit_price = F.when(
        F.col("priced_units") > 0, F.round(F.col("revenue") / F.col("priced_units"), 2)
    ).cast("decimal(18,2)")
    return per_month.select("sku", "month", "lines", "units", "revenue", unit_price.alias("avg_unit_price"))


def sales_by_quantity_tier(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """Lines, units and revenue per quantity tier that held each line's quantity.

    A line's tiers are the distinct (escala_min, escala_max) bounds of its SKU's tier
    rows that hold its units (``escala_min <= units`` and ``escala_max`` NULL or
    ``>= units``); a line counts once under each. Lines with no such tier (unknown SKU,
    unreadable units, a quantity above every bounded tier) go to NULL bounds. Lines are
    totalled per (sku, units) first, so the tier match runs on a small table.
    """
    per_qty = line_values(lines).groupBy("sku", "units").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("n_amount")
    )
    low, high = range_bounds(F.col("escala"))
    bounds = tiers.select(F.col("sku").alias("t_sku"), low.alias("escala_min"), high.alias("escala_max")).where(
        F.col("escala_min").isNotNull()
    ).distinct()
    matched = per_qty.join(
        bounds,
        (F.col("sku") == F.col("t_sku"))
        & F.col("units").isNotNull()
        & (F.col("escala_min") <= F.col("units"))
        & (F.col("escala_max").isNull() | (F.col("units") <= F.col("escala_max"))),
        "left",
    )
    return matched.groupBy("escala_min", "escala_max").agg(
        F.sum("n_lines").alias("lines"),
        F.sum(F.col("units") * F.col("n_lines")).alias("units"),
        money_sum("n_amount").alias("revenue"),
    )


# ----------------------------------------------------------------- rankings

def top_skus_by_units(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with most units (ties by SKU), with their line counts.

    Each task keeps its own top ``k`` before the merge, so only ``k`` rows per task move.
    """
    per_sku = (
        line_values(lines)
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("units").isNotNull())
    )
    order = [F.col("units").desc(), F.col("sku").asc()]
    top = per_sku.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "sku", "units", "lines")


def top_customers_by_spend(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest revenue (ties by id), with their orders."""
    per_customer = (
        line_values(lines)
        .where(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(money_sum("amount").alias("revenue"), F.count_distinct("orden_id").alias("orders"))
        .where(F.col("revenue").isNotNull())
    )
    order = [F.col("revenue").desc(), F.col("cliente_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "cliente_id", "revenue", "orders")


# ----------------------------------------------------------------- entry points

def run_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_revenue(read_export(spark, source_dir, ORDER_LINES))


def run_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales(read_export(spark, source_dir, ORDER_LINES))


def run_sales_by_branch_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_branch_state_month(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, BRANCHES)
    )


def run_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_cube(read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, BRANCHES))


def run_branch_rank_in_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return branch_rank_in_state_month(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, BRANCHES)
    )


def run_sales_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_customer_state(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, CUSTOMERS)
    )


def run_payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_method_mix(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, CUSTOMERS)
    )


def run_make_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return make_year_sales(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, PRODUCT_DETAIL)
    )


def run_sales_by_category_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_category_label(
        read_export(spark, source_dir, ORDER_LINES),
        read_export(spark, source_dir, PRICE_TIERS),
        read_export(spark, source_dir, CATEGORIES),
    )


def run_category_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_label_pieces(read_export(spark, source_dir, CATEGORIES))


def run_sku_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sku_monthly_sales(read_export(spark, source_dir, ORDER_LINES))


def run_sales_by_quantity_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_quantity_tier(read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, PRICE_TIERS))


def run_top_skus_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_skus_by_units(read_export(spark, source_dir, ORDER_LINES))


def run_top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_spend(read_export(spark, source_dir, ORDER_LINES))
