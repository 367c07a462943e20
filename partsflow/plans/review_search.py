"""Searching the texts of reviews and complaints through a word index.

``build_index`` writes one row per word and text, sorted by word, so a search reads only the
parts of the index that hold its words, never the texts. Texts are ranked by Okapi BM25:
rare words count more, repeats of a word count less and less, and long texts need more of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.text import curate_text
from partsflow.plans.facts import COMPLAINT, REVIEW, WORD_PATTERN, facts_cleaned
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import FACTS, read_export

PHRASES = ("pieza dañada", "envío tardó", "mal empaque")
# How soon repeats of a word stop counting, and how far long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words_of(text: Column) -> Column:
    """The words of a curated text, lower-cased and in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def build_index(spark: SparkSession, facts: DataFrame, root: str, categories: Sequence[str] = (REVIEW, COMPLAINT)) -> None:
    """Write the index of all texts with at least one word under ``root``.

    ``root/words`` has one row per word and text: ``word``, ``hecho_id``, ``uses`` of the word in it
    and ``length``, all words of the text. It is cut into ranges of word and text, so a word that
    most texts hold fills several files. ``root/totals`` has the number of texts and of their words.
    """
    texts = facts_cleaned(facts, F.col("categoria").isin(list(categories)) & F.col("descripcion").isNotNull())
    words = texts.select("hecho_id", words_of(F.col("descripcion")).alias("words")).select("hecho_id", "words", F.size("words").alias("length"))
    uses = words.select("hecho_id", "length", F.explode("words").alias("word")).groupBy("word", "hecho_id", "length").agg(F.count(F.lit(1)).alias("uses"))
    storage.write_table(uses.repartitionByRange("word", "hecho_id").sortWithinPartitions("word", "hecho_id"), f"{root}/words")
    written = spark.read.parquet(f"{root}/words")
    totals = written.agg(F.countDistinct("hecho_id").alias("texts"), F.sum("uses").alias("words"))
    storage.write_table(totals, f"{root}/totals")


def search(spark: SparkSession, root: str, phrases: Sequence[str] = PHRASES, best: int = 10) -> DataFrame:
    """The ``best`` texts for each phrase from the index under ``root``: phrase, rank, hecho_id, score.

    Phrases are curated like the texts; a word given twice counts once. Equal scores, to six decimals,
    rank by ``hecho_id``. A phrase without words, or whose words no text holds, has no rows.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words_of(curate_text(F.col("phrase"))))).alias("word"))
    terms = [tuple(r) for r in asked.collect()]
    asked = spark.createDataFrame(terms, "phrase string, word string")
    index = spark.read.parquet(f"{root}/words").where(F.col("word").isin(sorted({word for _, word in terms})))
    totals = spark.read.parquet(f"{root}/totals").first()
    texts, mean_length = totals["texts"], (totals["words"] or 0) / max(totals["texts"], 1)

    holding = index.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (texts - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    gain = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + damping)
    scores = (
        index.join(asked.join(holding, "word"), "word")
        .groupBy("phrase", "hecho_id")
        .agg(F.round(F.sum(gain), 6).alias("score"))
    )
    order = Window.partitionBy("phrase").orderBy(F.desc("score"), "hecho_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("phrase", "rank", "hecho_id", "score")


def run_review_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index the reviews and complaints, then search them for the usual phrases."""
    root = output_root(spark, source_dir, "review_index")
    build_index(spark, read_export(spark, source_dir, FACTS), root)
    return search(spark, root)
