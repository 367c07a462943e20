"""Customers as they were at any time, from the versions that successive exports bring.

Versions are numbered by ``version_id`` (rows sharing one are copies) and dated by
``actualizado``. Which export brought a version does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.fields import split_address
from partsflow.functions.parsing import iso_date
from partsflow.functions.text import curate_text
from partsflow.operators.latest import latest_per_key
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import CUSTOMER_COLUMNS, CUSTOMER_VERSIONS, ORDER_LINES, read_export

CUSTOMER_VALUES = CUSTOMER_COLUMNS[1:]


def customer_history(versions: DataFrame) -> DataFrame:
    """One row per period in which a customer's values held.

    ``valid_to`` is the start of the customer's next period, NULL on the last. ``changed``
    names the values that differ from the period before. A version that repeats all values
    of the one before starts no period; of versions with the same time the last counts.
    Both window steps share one shuffle and one sort by customer.
    """
    rows = latest_per_key(
        versions.select("cliente_id", "actualizado", "version_id", *CUSTOMER_VALUES),
        ["cliente_id", "actualizado"], ["version_id"],
    )
    in_time = Window.partitionBy("cliente_id").orderBy("actualizado")
    before = rows.withColumn("before", F.lag(F.struct(*CUSTOMER_VALUES)).over(in_time))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CUSTOMER_VALUES
    ]))
    is_first = F.col("before").isNull()
    return (
        before.withColumn("changed", F.when(is_first, F.array().cast("array<string>")).otherwise(changed))
        .where(is_first | (F.size("changed") > 0))
        .withColumn("valid_to", F.lead("actualizado").over(in_time))
        .select("cliente_id", F.col("actualizado").alias("valid_from"), "valid_to", *CUSTOMER_VALUES, "changed")
    )


def orders_with_customer_at_order(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order line with its customer's address as it stood on the order date.

    A line takes the last version dated on or before its order date, at any time of that
    day; without one the address is NULL. Versions become periods of days first, so at most
    one matches a line: an equality join on the customer with a range condition, which
    Spark can split where one customer has very many lines.
    """
    postal, state, rest = split_address(curate_text(F.col("direccion")))
    dated = versions.where(F.col("cliente_id").isNotNull()).select(
        F.col("cliente_id").alias("_customer"), F.to_date("actualizado").alias("_from"), "actualizado", "version_id", "direccion"
    )
    last_of_day = latest_per_key(dated, ["_customer", "_from"], ["actualizado", "version_id"])
    periods = last_of_day.select(
        "_customer", "_from", F.lead("_from").over(Window.partitionBy("_customer").orderBy("_from")).alias("_to"),
        "version_id", postal.alias("codigo_postal"), state.alias("estado"), rest.alias("direccion"),
    )
    orders = lines.select(
        "orden_id", "cliente_id", "sku", "cantidad", "precio", "fecha_orden", iso_date(F.col("fecha_orden")).alias("_date")
    )
    held = (
        (F.col("cliente_id") == F.col("_customer"))
        & (F.col("_date") >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col("_date") < F.col("_to")))
    )
    return orders.join(periods, held, "left").drop("_date", "_customer", "_from", "_to")


def run_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer history table and return it."""
    target = f"{output_root(spark, source_dir, 'curated')}/clientes_historia"
    return storage.write_and_read(spark, customer_history(read_export(spark, source_dir, CUSTOMER_VERSIONS)), target)


def run_orders_with_customer_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order lines with their customers' addresses at the time, and return them."""
    target = f"{output_root(spark, source_dir, 'curated')}/ordenes_cliente_en_fecha"
    joined = orders_with_customer_at_order(
        read_export(spark, source_dir, ORDER_LINES), read_export(spark, source_dir, CUSTOMER_VERSIONS)
    )
    return storage.write_and_read(spark, joined, target)
