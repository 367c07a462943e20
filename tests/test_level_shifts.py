"""Periods of steady sales against trying every split, and planted shifts. Series are made up."""

from __future__ import annotations

import datetime as dt
import math
from functools import lru_cache

import numpy as np
import pytest

from partsflow.plans.level_shifts import cheapest_periods, sales_level_shifts


def every_split(values: np.ndarray, least: int) -> tuple[float, int]:
    """Least cost of any split, and its fewest periods."""
    price = 3 * math.log(len(values)) * float(np.mean(np.diff(values) ** 2)) / 2

    @lru_cache(None)
    def rest(start: int) -> tuple[float, int]:
        if start == len(values):
            return 0.0, 0
        options = []
        for end in range(start + least, len(values) + 1):
            cost, periods = rest(end)
            options.append((round(cost + float(((values[start:end] - values[start:end].mean()) ** 2).sum()) + price, 6), periods + 1))
        return min(options, default=(math.inf, 0))

    return rest(0)


@pytest.mark.parametrize("seed", range(12))
def test_periods_cost_least(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.poisson(rng.integers(1, 9), rng.integers(3, 15)) for _ in range(4)])
    found = cheapest_periods(values, 4)
    assert [a for a, _ in found] == [0, *(b for _, b in found[:-1])] and found[-1][1] == len(values) and all(b - a >= 4 for a, b in found)
    price = 3 * math.log(len(values)) * float(np.mean(np.diff(values) ** 2)) / 2
    cost = sum(float(((values[a:b] - values[a:b].mean()) ** 2).sum()) + price for a, b in found)
    assert (pytest.approx(cost, abs=1e-4), len(found)) == every_split(values, 4)


def test_planted_shift_is_found_and_level_sales_have_one_period(spark):
    first, days = dt.date(2021, 1, 1), 120
    rows = []
    for day in range(days):
        date = str(first + dt.timedelta(day))
        rows += [("steady", f"s{day}-{k}", date) for k in range(3)] + [("grown", f"g{day}-{k}", date) for k in range((2 if day < 70 else 8) + day % 2)]
        rows.append(("steady", f"s{day}-0", date))  # a second line of the same order
    lines = spark.createDataFrame([(*r, "1", "1") for r in rows + [("undated", "u", "soon"), ("earlier", "e", "2001-01-01")]],
                                  "sucursal_id string, orden_id string, fecha_orden string, cantidad string, precio string")
    found = sales_level_shifts(lines, first, first + dt.timedelta(days - 1)).orderBy("sucursal_id", "first_day").collect()
    shift = first + dt.timedelta(70)
    assert [tuple(r) for r in found] == [("grown", first, shift - dt.timedelta(1), 2.5), ("grown", shift, first + dt.timedelta(days - 1), 8.5),
                                         ("steady", first, first + dt.timedelta(days - 1), 3.0)]
