"""Patterns of successive purchases equal those of trying every list of parts."""

from __future__ import annotations

import datetime
import random

from partsflow.plans.purchase_patterns import _extended, part_patterns


def by_brute_force(rows, least):
    customers = {}
    for customer, sku, day in rows:
        customers.setdefault(customer, []).append((day, sku))

    def shows(bought, pattern):
        last = ""
        for sku in pattern:
            days = [d for d, s in bought if s == sku and d > last]
            if not days:
                return False
            last = min(days)
        return True

    skus = sorted({sku for _, sku, _ in rows})
    level, found = [(s,) for s in skus], {}
    while level:
        counts = {p: sum(shows(b, p) for b in customers.values()) for p in (q + (s,) for q in level for s in skus)}
        level = [p for p, n in counts.items() if n >= least]
        found |= {p: counts[p] for p in level}
    return found


def test_patterns_equal_brute_force(spark):
    rng = random.Random(5)
    start = datetime.date(2021, 1, 1)
    rows = [
        (f"c{rng.randrange(12)}", rng.choice("aaabbcdE"), str(start + datetime.timedelta(days=rng.randrange(9))))
        for _ in range(150)
    ]
    unusual = [(None, "a", "2021-01-01"), ("c1", None, "2021-01-02"), ("c1", "a", "no date"), ("CL-000GENERAL", "a", "2021-01-01"), rows[0]]
    lines = spark.createDataFrame([(c, s, d, "1", "1") for c, s, d in rows + unusual], "cliente_id string, sku string, fecha_orden string, cantidad string, precio string")
    found = {tuple(r["pattern"]): r["customers"] for r in part_patterns(lines, min_customers=5).collect()}
    assert found == by_brute_force(rows, 5) and max(map(len, found)) > 2


def test_no_patterns_without_purchases(spark):
    lines = spark.createDataFrame([], "cliente_id string, sku string, fecha_orden string, cantidad string, precio string")
    assert part_patterns(lines).count() == 0


def test_patterns_are_extended_by_own_later_purchases_only(spark):
    day = datetime.date
    reached = spark.createDataFrame([("c", 0, day(2021, 1, 2)), ("d", 0, day(2021, 1, 2))], "cliente_id string, id long, day date")
    bought = spark.createDataFrame([("c", 7, [day(2021, 1, 1), day(2021, 1, 4), day(2021, 1, 5)]), ("d", 7, [day(2021, 1, 2)])], "cliente_id string, part long, days array<date>")
    tried = spark.createDataFrame([(0, part) for part in range(500)], "head long, part long")
    found = _extended(reached, bought, tried).collect()
    assert [(r["cliente_id"], r["head"], r["part"], r["day"]) for r in found] == [("c", 0, 7, day(2021, 1, 4))]
