"""Customers registered twice are found despite errors and gaps; others are left alone."""

from __future__ import annotations

import random

from conftest import data_dir
from partsflow.plans.duplicate_customers import _candidates, _comparable, duplicate_customers, FIELDS
from partsflow.sources.exports import read_export

SCHEMA = "cliente_id string, cliente string, telefono string, direccion string, email string, numero_tarjeta string"


def test_misspelt_registrations_are_found(spark):
    # The second registrations are made up for the test: one character changed, missing or added.
    rng = random.Random(3)

    def misspelt(text):
        place = rng.randrange(len(text))
        return text[:place] + rng.choice(["", "7", text[place] + "7"]) + text[place + 1:]

    fields = SCHEMA.replace(" string", "").split(", ")
    customers = read_export(spark, data_dir("sf0.01"), "detalle_cliente").select(fields).dropDuplicates(["cliente_id"]).collect()
    rows, reachable = [tuple(r) for r in customers], set()
    for number, r in enumerate(customers):
        by_phone = number % 2 == 0
        contact = r["telefono"] if by_phone else r["direccion"]
        if r["cliente"] and contact:
            reachable.add(("2-" + r["cliente_id"], r["cliente_id"]))
            rows.append(("2-" + r["cliente_id"], misspelt(r["cliente"]), misspelt(contact) if by_phone else None, None if by_phone else misspelt(contact), None, None))
    found = duplicate_customers(spark.createDataFrame(rows, SCHEMA)).collect()
    pairs = {(r["id_a"], r["id_b"]) for r in found}
    assert len(pairs) == len(found) and all(a < b for a, b in pairs)
    assert all(0.5 < r["probability"] <= 1 for r in found)
    assert len(pairs & reachable) >= 0.95 * len(reachable)
    assert len(pairs - reachable) <= 0.05 * len(pairs)


def test_empty_and_missing_values_match_nothing(spark):
    rows = [("a", None, None, None, None, None), ("b", None, None, None, None, None), ("c", "", " ", "", "", ""), ("d", "", " ", "", "", ""), (None, "x", "1", "y", "z", "2")]
    assert duplicate_customers(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert duplicate_customers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_people_with_one_name_and_mail_provider_are_not_all_compared(spark):
    # Made up for the test: 300 people who share a name and the end of their addresses.
    rows = [(f"c{n}", "ana ruiz", None, None, f"{n * 7919 % 100_000:05d}{n:05d}ana@mail.invalid", None) for n in range(300)]
    people = spark.createDataFrame(rows, SCHEMA).rdd.zipWithIndex().map(lambda r: (*r[0], r[1])).toDF(f"{SCHEMA}, person long")
    assert _candidates(people.select("cliente_id", "person", *[_comparable(c).alias(c) for c in FIELDS])).count() < 300
