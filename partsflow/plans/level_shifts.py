"""Dates on which a branch's daily orders moved to a lasting higher or lower level.

Orders are counted per branch and day by Spark; the days of one branch, of which there are as many as
the calendar has, are then split where that costs least: a period costs its squared distance from
its mean, plus a fixed price that grows with the branch's everyday noise.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.plans.lines import line_values
from partsflow.sources.exports import ORDER_LINES, read_export

FIRST_DAY, LAST_DAY = dt.date(2017, 1, 1), dt.date(2021, 12, 31)
LEAST_DAYS = 14


def cheapest_periods(values: np.ndarray, least_days: int = LEAST_DAYS) -> list[tuple[int, int]]:
    """Start and end of the periods, of ``least_days`` at least, that cost least in all; of
    equally cheap ones the fewest. A series too short to split is one period."""
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    price = 3 * math.log(n) * noise
    sums, squares = (np.concatenate([[0], np.cumsum(v)]).astype(float) for v in (values, values**2))
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(min(least_days, n), n + 1):
        begin = np.arange(0, max(1, end - least_days + 1))
        total = cost[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + price
        near = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, squares[end]))
        best = near[np.argmin(periods[near])]
        cost[end], periods[end], start[end] = total[best], periods[best] + 1, best
    found, end = [], n
    while end:
        found.append((int(start[end]), end))
        end = int(start[end])
    return found[::-1]


def _periods(days: pd.DataFrame, first_day: dt.date, last_day: dt.date) -> pd.DataFrame:
    values = np.zeros((last_day - first_day).days + 1, np.int64)
    values[[(d - first_day).days for d in days["order_date"]]] = days["orders"]
    rows = [(days["sucursal_id"].iloc[0], first_day + dt.timedelta(a), first_day + dt.timedelta(b - 1), float(values[a:b].mean())) for a, b in cheapest_periods(values)]
    return pd.DataFrame(rows, columns=["sucursal_id", "first_day", "last_day", "mean_orders"])


def sales_level_shifts(lines: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Periods of steady daily orders per branch; days without orders count as zero and branches
    without any order in that time are left out."""
    dated = line_values(lines.select("sucursal_id", "orden_id", "fecha_orden", "cantidad", "precio")).where(F.col("order_date").between(first_day, last_day))
    daily = dated.groupBy("sucursal_id", "order_date").agg(F.count_distinct("orden_id").alias("orders"))
    return daily.groupBy("sucursal_id").applyInPandas(
        partial(_periods, first_day=first_day, last_day=last_day), "sucursal_id string, first_day date, last_day date, mean_orders double"
    )


def run_sales_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_level_shifts(read_export(spark, source_dir, ORDER_LINES))
