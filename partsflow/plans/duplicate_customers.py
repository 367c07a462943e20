"""Customers registered more than once under different ids, despite misspelt or missing data.

Two registrations are compared if their names and one way to reach them (telephone, address, e-mail
or card) each agree but for one character at most. How much each agreement or difference tells is
learned from the data, after Fellegi and Sunter: how often it occurs between registrations of one
person, against how often it occurs between any two.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.text import curate_text
from partsflow.operators.pairs import pairs_within_groups
from partsflow.session import checkpoint_dir
from partsflow.sources.exports import CUSTOMERS, read_export

NAME = "cliente"
CONTACTS = ("telefono", "direccion", "email", "numero_tarjeta")
FIELDS = (NAME, *CONTACTS)
# How two values compare. A missing value tells nothing.
MISSING, EQUAL, NEAR, DIFFERENT = range(4)
NEAR_EDITS = 2
#: People with one contact who are all compared; of more, those with similar names are.
MANY = 20


def _comparable(field: str) -> Column:
    """Lower-cased text without outer spaces, of numbers the digits alone; NULL when nothing is left."""
    text = F.lower(F.trim(curate_text(F.col(field))))
    if field in ("telefono", "numero_tarjeta"):
        text = F.regexp_replace(text, "[^0-9]", "")
    return F.when(text != "", text)


def _halves(text: Column) -> Column:
    """Keys of which two texts share one if they differ by one character at most.

    One missing, added or changed character leaves either the first or the last half as it was. As a
    text can't tell whether it is the longer one, it gives the halves for its own length and for one less.
    """
    def keys(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("n"), F.lit(True).alias("first"), F.substring(text, F.lit(1), half).alias("part")),
                F.struct(length.alias("n"), F.lit(False).alias("first"), F.right(text, length - half).alias("part"))]

    size = F.char_length(text)
    return F.array(*keys(size), *keys(size - 1))


def _one_less(text: Column, place: Column) -> Column:
    """``text`` without its character at ``place``, from 1; whole at place 0."""
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.char_length(text)))


def _candidates(people: DataFrame) -> DataFrame:
    """Pairs of numbers of people worth comparing: one of their contacts agrees but for one character.

    Two such texts are equal once each lacks one character at most, so every text gives itself and what is
    left without each of its characters. A contact that many people share pairs only those whose names have
    a half in common; large groups are paired in blocks by many tasks.
    """
    texts = people.select("person", F.explode(F.array(*[F.struct(F.lit(c).alias("contact"), F.col(c).alias("text")) for c in CONTACTS])).alias("by")).select("person", "by.*")
    placed = texts.where("text IS NOT NULL").withColumn("place", F.explode(F.sequence(F.lit(0), F.char_length("text"))))
    # Of equal characters in a row, leaving out any gives the same text.
    placed = placed.where((F.col("place") == 0) | (F.substring("text", F.col("place"), F.lit(1)) != F.substring("text", F.col("place") + 1, F.lit(1))))
    keys = placed.select("person", F.xxhash64("contact", _one_less(F.col("text"), F.col("place"))).alias("key"))
    shared = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1").checkpoint()
    names = F.coalesce(_halves(F.col(NAME)), F.array(F.lit(None).cast("struct<n:int,first:boolean,part:string>")))
    many = shared.where(F.col("n") > MANY).join(people.select("person", F.explode(names).alias("name")), "person")
    groups = shared.where(F.col("n") <= MANY).select("person", "key").unionByName(many.select("person", F.xxhash64("key", "name").alias("key")).distinct())
    pairs = pairs_within_groups(groups.distinct(), "key", ["person"])
    return pairs.select(F.col("a_person").alias("a"), F.col("b_person").alias("b")).distinct()


def _compared(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """``pairs`` of numbers of people as ``id_a`` < ``id_b``, with one level of agreement per field and
    ``same_name``, whether the names agree but for one character."""
    for side in ("a", "b"):
        renamed = people.select(F.col("person").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("cliente_id", *FIELDS)])
        pairs = pairs.join(renamed, side)

    def level(field: str) -> Column:
        a, b = F.col(f"a_{field}"), F.col(f"b_{field}")
        return (
            F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
            .when(F.levenshtein(a, b, NEAR_EDITS) >= 0, NEAR).otherwise(DIFFERENT).alias(field)
        )

    a, b = F.col(f"a_{NAME}"), F.col(f"b_{NAME}")
    same_name = a.eqNullSafe(b) | F.coalesce(F.levenshtein(a, b, 1) >= 0, F.lit(False))
    ids = ("a_cliente_id", "b_cliente_id")
    return pairs.select(F.least(*ids).alias("id_a"), F.greatest(*ids).alias("id_b"), *[level(c) for c in FIELDS], same_name.alias("same_name"))


def _chance_pairs(people: DataFrame, count: int) -> DataFrame:
    """About ``count`` pairs that only chance brings together, the same ones at every run."""
    def drawn(side: str) -> DataFrame:
        return people.select(F.pmod(F.xxhash64("cliente_id", F.lit(side)), F.lit(count)).alias("draw"), F.col("cliente_id").alias(f"id_{side}"), F.col("person").alias(side))

    return drawn("a").join(drawn("b"), "draw").where("id_a != id_b").select("a", "b")


def _frequencies(rows: Sequence[tuple[tuple[int, ...], float]]) -> list[list[float]]:
    """Per field, the share of each level among pairs with both values; a missing one gets 1."""
    shares = []
    for field in range(len(FIELDS)):
        counts = [0.0, 0.5, 0.5, 0.5]
        for levels, weight in rows:
            if levels[field] != MISSING:
                counts[levels[field]] += weight
        shares.append([1.0] + [n / sum(counts[1:]) for n in counts[1:]])
    return shares


def learn_weights(candidates: Sequence[tuple[tuple[int, ...], float]], chance: Sequence[tuple[tuple[int, ...], float]], people: int, rounds: int = 50) -> tuple[float, list[list[float]]]:
    """Log odds that any two registrations are one person, and what each level of each field adds.

    Both lists hold combinations of levels with their number of pairs, at most 4 to the power of the
    number of fields. Expectation maximisation: pairs count as one person by their present probability,
    which gives new frequencies. Pairs that are not candidates count as different people.
    """
    by_chance = _frequencies(chance)
    same = [[1.0, 0.8, 0.15, 0.05] for _ in FIELDS]
    all_pairs = max(people * (people - 1) / 2, 1.0)
    prior = min(1 / max(people, 2), 0.5)
    for step in range(rounds + 1):
        start = math.log(prior / (1 - prior))
        weights = [[math.log(m / u) for m, u in zip(ms, us)] for ms, us in zip(same, by_chance)]
        if step == rounds:
            break
        odds = [start + sum(w[level] for w, level in zip(weights, levels)) for levels, _ in candidates]
        matched = [(levels, n / (1 + math.exp(-max(min(o, 500), -500)))) for (levels, n), o in zip(candidates, odds)]
        prior = min(max(sum(n for _, n in matched), 0.5) / all_pairs, 0.5)
        same = _frequencies(matched)
    return start, weights


def duplicate_customers(customers: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of registrations that are one person with a probability above ``least``.

    Returns ``id_a`` < ``id_b`` and ``probability``, each pair once. Ids themselves are not compared. Of
    rows with one id any is taken; rows without id, and those with no contact at all, match nothing.
    """
    checkpoint_dir(customers.sparkSession)
    people = customers.where(F.col("cliente_id").isNotNull()).dropDuplicates(["cliente_id"])
    people = people.select("cliente_id", *[_comparable(c).alias(c) for c in FIELDS], F.monotonically_increasing_id().alias("person")).checkpoint()
    count = people.count()
    compared = _compared(_candidates(people), people).where("same_name").checkpoint()

    def combinations(pairs: DataFrame) -> list[tuple[tuple[int, ...], float]]:
        return [(tuple(r[:-1]), float(r[-1])) for r in pairs.groupBy(*FIELDS).count().collect()]

    start, weights = learn_weights(combinations(compared), combinations(_compared(_chance_pairs(people, max(count, 1)), people)), count)
    odds = F.lit(start)
    for field, added in zip(FIELDS, weights):
        odds = odds + F.get(F.array(*[F.lit(w) for w in added]), F.col(field))
    return compared.select("id_a", "id_b", (1 / (1 + F.exp(-odds))).alias("probability")).where(F.col("probability") > least)


def run_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_customers(read_export(spark, source_dir, CUSTOMERS))
