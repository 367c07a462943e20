"""Business facts (site and after-sale activity): the clean facts table and the reports
built on it.

Facts arrive at least once, so the export can hold exact repeats of a ``hecho_id``.
``facts_cleaned`` keeps one row per id, trims and lower-cases the category and curates
the free text; every report reads facts through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.text import curate_text, normalise_label
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import FACT_LOADS, FACTS, ORDER_LINES, read_export

FACT_COLUMNS = [
    "hecho_id", "categoria", "descripcion", "valor", "fecha_hecho", "fecha_carga", "orden_id", "cliente_id",
]
REVIEW = "reseña"
COMPLAINT = "queja"
RETURN = "devolución"
LATE_AFTER_SECONDS = 3600
# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def clean_facts(facts: DataFrame) -> DataFrame:
    """Normalise category and description without removing repeats (row-wise)."""
    return facts.select(
        "hecho_id",
        normalise_label(F.col("categoria")).alias("categoria"),
        curate_text(F.col("descripcion")).alias("descripcion"),
        "valor", "fecha_hecho", "fecha_carga", "orden_id", "cliente_id",
    )


def facts_cleaned(facts: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per ``hecho_id``; rows sharing an id are copies, so any one is kept.

    ``where`` (over the cleaned columns) is applied before the de-duplication, which is
    equivalent because copies are equal, and means only the facts a report needs are
    shuffled by id.
    """
    cleaned = clean_facts(facts)
    if where is not None:
        cleaned = cleaned.where(where)
    return cleaned.dropDuplicates(["hecho_id"])


def facts_by_category_day(facts: DataFrame) -> DataFrame:
    """Per (category, calendar day of the fact): facts and sum of values."""
    return (
        facts_cleaned(facts)
        .groupBy("categoria", F.to_date("fecha_hecho").alias("day"))
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("valor").cast("double").alias("valor_sum"))
    )


def facts_load_delay_profile(facts: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per category: facts, facts loaded more than ``late_after_seconds`` late, the
    largest delay and the late share. Delays are whole seconds, rounded down."""
    # Microseconds between the two wall-clock times, free of any time-zone shift.
    micros = F.timestamp_diff("MICROSECOND", F.col("fecha_hecho"), F.col("fecha_carga"))
    delay = F.floor(micros / 1_000_000)
    return (
        facts_cleaned(facts)
        .withColumn("delay", delay)
        .groupBy("categoria")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_facts"),
            F.max("delay").cast("bigint").alias("max_delay_s"),
        )
        .withColumn("late_share", (F.col("late_facts") / F.col("facts")).cast("double"))
    )


def order_branches(lines: DataFrame) -> DataFrame:
    """Distinct (orden_id, sucursal_id) pairs named by the order lines."""
    return lines.select("orden_id", "sucursal_id").where(F.col("orden_id").isNotNull()).distinct()


def review_ratings_by_branch(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per branch: reviews of its orders, mean rating and reviews rated 2 or less."""
    reviews = facts_cleaned(
        facts, (F.col("categoria") == REVIEW) & F.col("orden_id").isNotNull() & F.col("valor").isNotNull()
    ).select("hecho_id", "orden_id", "valor")
    return (
        reviews.join(order_branches(lines), "orden_id")
        .groupBy("sucursal_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("valor").cast("double").alias("avg_rating"),
            F.count_if(F.col("valor") <= 2).alias("low_reviews"),
        )
    )


def returns_rate_by_branch(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per branch: distinct orders, orders with a recorded return, and the return rate."""
    returned = (
        facts_cleaned(facts, (F.col("categoria") == RETURN) & F.col("orden_id").isNotNull())
        .select("orden_id")
        .distinct()
        .withColumn("is_returned", F.lit(True))
    )
    return (
        order_branches(lines)
        .join(returned, "orden_id", "left")
        .groupBy("sucursal_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("is_returned").alias("returned"))
        .withColumn("return_rate", (F.col("returned") / F.col("orders")).cast("double"))
    )


def review_word_counts(facts: DataFrame, categories: tuple[str, ...] = (REVIEW, COMPLAINT)) -> DataFrame:
    """Word frequencies in the curated, lower-cased text of reviews and complaints.

    Each fact yields its words as occurrences and its distinct words as facts, so a single
    aggregation per word, partial before its shuffle, counts both.
    """
    texts = facts_cleaned(facts, F.col("categoria").isin(list(categories)) & F.col("descripcion").isNotNull())
    words = texts.select(F.regexp_extract_all(F.lower("descripcion"), F.lit(WORD_PATTERN), 0).alias("words"))

    def counted(array: Column, occurrences: int, facts: int) -> Column:
        return F.transform(array, lambda w: F.struct(
            w.alias("word"), F.lit(occurrences).alias("occurrences"), F.lit(facts).alias("facts")
        ))

    both = F.concat(counted(F.col("words"), 1, 0), counted(F.array_distinct("words"), 0, 1))
    return words.select(F.inline(both)).groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("facts").alias("facts")
    )


# Funnel steps of site activity, in order.
FUNNEL_STEPS = ("visita", "búsqueda", "carrito", "compra")


def facts_funnel_by_month(facts: DataFrame) -> DataFrame:
    """Per month of the fact: distinct customers at each funnel step and the share of
    visiting customers who bought.

    Facts without a customer id are left out. Customers are counted per step
    independently (a buyer need not have a recorded visit in the same month), and
    ``purchase_rate`` is buyers over visitors (NULL when nobody visited).
    """
    steps = (
        facts_cleaned(facts, F.col("cliente_id").isNotNull() & F.col("categoria").isin(list(FUNNEL_STEPS)))
        .select(F.trunc(F.to_date("fecha_hecho"), "month").alias("month"), "categoria", "cliente_id")
        .distinct()
    )
    names = ["visitors", "searchers", "carters", "buyers"]
    counts = [
        F.count_if(F.col("categoria") == step).alias(name) for step, name in zip(FUNNEL_STEPS, names)
    ]
    return (
        steps.groupBy("month")
        .agg(*counts)
        .withColumn(
            "purchase_rate",
            F.when(F.col("visitors") > 0, F.col("buyers") / F.col("visitors")).cast("double"),
        )
    )


# ----------------------------------------------------------------- entry points

def visit_sessions(facts: DataFrame, exclude: tuple[str, ...] = ("CL-000GENERAL",), gap_minutes: int = 30) -> DataFrame:
    """Visits of each customer to the site: facts less than ``gap_minutes`` apart belong together.

    Customers in ``exclude`` stand for many people. Copies count once, and a visit may last past midnight.
    """
    steps = F.col("categoria").isin(list(FUNNEL_STEPS)) & F.col("cliente_id").isNotNull() & ~F.col("cliente_id").isin(list(exclude))
    seen = facts_cleaned(facts, steps)
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"  # a window also takes in what lies exactly at its end
    of = lambda step, name: F.count_if(F.col("categoria") == step).alias(name)
    return seen.groupBy("cliente_id", F.session_window("fecha_hecho", gap)).agg(
        F.min("fecha_hecho").alias("started"), F.max("fecha_hecho").alias("ended"), F.count("*").alias("facts"),
        of("búsqueda", "searches"), of("carrito", "carts"), of("compra", "purchases"),
    ).drop("session_window")


def run_visit_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_sessions(read_export(spark, source_dir, FACT_LOADS))


def run_facts_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean facts table and return it."""
    target = f"{output_root(spark, source_dir, 'curated')}/hechos_limpios"
    return storage.write_and_read(spark, facts_cleaned(read_export(spark, source_dir, FACTS)), target)


def run_facts_by_category_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts_by_category_day(read_export(spark, source_dir, FACTS))


def run_facts_load_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts_load_delay_profile(read_export(spark, source_dir, FACTS))


def run_review_ratings_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_ratings_by_branch(read_export(spark, source_dir, FACTS), read_export(spark, source_dir, ORDER_LINES))


def run_returns_rate_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns_rate_by_branch(read_export(spark, source_dir, FACTS), read_export(spark, source_dir, ORDER_LINES))


def run_facts_funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts_funnel_by_month(read_export(spark, source_dir, FACTS))


def run_review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_word_counts(read_export(spark, source_dir, FACTS))
