"""Values read from each order line, shared by every sales report.

* ``units``      -- lenient integer of ``cantidad``.
* ``price``      -- ``precio`` without outer spaces as decimal(12,2) when it is digits
  with an optional point and one or two decimals, else NULL.
* ``amount``     -- units times price, NULL if either is NULL.
* ``order_date`` -- ``fecha_orden`` read as yyyy-MM-dd, NULL when not a valid date.

Every line counts, exact re-exports included, and keys compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.functions.parsing import iso_date, lenient_int, price_decimal

MONEY = "decimal(18,2)"


def line_values(lines: DataFrame) -> DataFrame:
    """Add ``units``, ``price``, ``amount`` and ``order_date`` to raw order lines."""
    return lines.withColumns(
        {
            "units": lenient_int(F.col("cantidad")),
            "price": price_decimal(F.col("precio")),
            "order_date": iso_date(F.col("fecha_orden")),
        }
    ).withColumn("amount", F.col("units") * F.col("price"))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of amounts as decimal(18,2); NULL when nothing adds."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)
