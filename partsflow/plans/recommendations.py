"""Parts that each customer may want next, judged by what customers with similar purchases bought.

For a part i that a customer has, every buyer of i who also has part j speaks for j. Parts with few
buyers say little, so their share leans on how popular j is overall. Parts in a customer's
basket add up, and what the customer has already is left out. The same method run without every
customer's last order tells how many of those orders it would have foreseen.

Each purchase brings its part's companions to its customer as one row of short lists, and a task
ranks many customers at once, so no row is made for each customer and candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsflow.functions.parsing import iso_date
from partsflow.operators.pairs import pairs_within_groups
from partsflow.plans.customers import WALK_IN_CUSTOMER
from partsflow.session import output_root
from partsflow.sources import storage
from partsflow.sources.exports import ORDER_LINES, PRICE_TIERS, read_export

#: Companions kept for each part, and the buyers' worth of weight that popularity has.
COMPANIONS, PRIOR_BUYERS = 20, 50


def purchases(lines: DataFrame, tiers: DataFrame) -> DataFrame:
    """``cliente_id``, ``sku`` and ``last`` (bought in the customer's last order only) of parts in the catalogue.

    The last order has the latest order date, undated ones being earliest; ties go to the greatest id.
    """
    bought = lines.where("cliente_id IS NOT NULL").join(tiers.select("sku").distinct(), "sku", "left_semi")
    bought = bought.select("cliente_id", "sku", "orden_id", iso_date(F.col("fecha_orden")).alias("order_date"))
    last = bought.groupBy("cliente_id").agg(F.max(F.struct("order_date", "orden_id")).alias("newest")).select("cliente_id", F.col("newest.orden_id").alias("last_order"))
    return bought.join(last, "cliente_id").groupBy("cliente_id", "sku").agg(
        F.min(F.col("orden_id") == F.col("last_order")).alias("last"), F.max(F.col("orden_id") == F.col("last_order")).alias("in_last")
    )


def popular_parts(bought: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every part of the catalogue with its buyers, its place by them and its ``part`` number in order of ``sku``: one row per part."""
    buyers = bought.groupBy("sku").agg(F.count("*").alias("buyers"))
    parts = tiers.select("sku").distinct().join(buyers, "sku", "left").withColumn("buyers", F.coalesce("buyers", F.lit(0)))
    return parts.withColumn("part", F.row_number().over(Window.orderBy("sku"))).withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "sku")))


def popular_unbought(bought: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """At least the ``k`` most popular parts that each customer lacks (all, if fewer)."""
    reach = bought.groupBy("cliente_id").agg(F.count("*").alias("n"))
    places = reach.select("cliente_id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + k)).alias("place"))
    return places.join(popular.select("place", "sku"), "place").select("cliente_id", "sku").join(bought.select("cliente_id", "sku"), ["cliente_id", "sku"], "left_anti")


def companions(bought: DataFrame, popular: DataFrame) -> DataFrame:
    """``sku`` with the lists ``places``, ``buyers`` and ``both`` of the parts that most of its buyers have too.

    The walk-in customer stands for many people, so it doesn't speak for what goes together.
    """
    people = bought.where(F.col("cliente_id") != WALK_IN_CUSTOMER).join(popular.select("sku", "part"), "sku").select("cliente_id", "part")
    pairs = pairs_within_groups(people, "cliente_id", ["part"]).groupBy("a_part", "b_part").agg(F.count("*").cast("int").alias("both"))
    ways = F.array(*(F.struct(F.col(a).alias("part"), F.col(b).alias("other"), "both") for a, b in (("a_part", "b_part"), ("b_part", "a_part"))))
    best = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("both"), "other"))
    closest = pairs.select(F.inline(ways)).withColumn("nearness", best).where(F.col("nearness") <= COMPANIONS)
    others = popular.select(F.col("part").alias("other"), "place", "buyers")
    lists = closest.join(others, "other").groupBy("part").agg(F.collect_list(F.struct("place", "buyers", "both")).alias("with"))
    return lists.join(popular.select("part", "sku"), "part").select("sku", F.col("with.place").alias("places"), F.col("with.buyers").alias("buyers"), F.col("with.both").alias("both"))


def most_popular(bought: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """For each customer the lists ``places`` and ``buyers`` of so many popular parts that ``k`` of them are new (all, if fewer)."""
    reach = bought.groupBy("cliente_id").agg(F.count("*").cast("int").alias("n"))
    places = reach.select("n").distinct().select("n", F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("place"))
    lists = places.join(popular.select("place", "buyers"), "place").groupBy("n").agg(F.collect_list(F.struct("place", "buyers")).alias("first"))
    return reach.join(lists, "n").select("cliente_id", F.col("first.place").alias("places"), F.col("first.buyers").alias("buyers"))


def _ranked(rows: pa.Table, k: int) -> pa.RecordBatch:
    """The ``k`` best places of each customer in ``rows``, which hold all rows of these customers."""
    rows = rows.combine_chunks()
    column = {name: rows[name].combine_chunks() for name in rows.column_names}
    names = column["cliente_id"].dictionary_encode()
    customer = names.indices.to_numpy().astype(np.int64)
    lengths = column["places"].value_lengths().to_numpy()
    place, buyers, both = (column[c].flatten().to_numpy().astype(np.int64) for c in ("places", "buyers", "both"))
    own = column["place"].to_numpy()
    width = max(place.max(initial=0), own.max(initial=0)) + 1
    leaning = np.bincount(customer, column["leaning"].to_numpy())
    key, weight = np.repeat(customer, lengths) * width + place, both / np.repeat(column["size"].to_numpy(), lengths)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    key, buyers, weight = key[starts], buyers[order][starts], np.add.reduceat(weight[order], starts) if len(starts) else weight
    new = ~np.isin(key, customer * width + own)
    who, place = np.divmod(key[new], width)
    score = np.round(weight[new] + leaning[who] * buyers[new], 9)
    order = np.lexsort((place, -score, who))
    who, place = who[order], place[order]
    rank = np.arange(len(who)) - np.searchsorted(who, who) + 1
    top = rank <= k
    return pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(who[top])), pa.array(rank[top], pa.int32()), pa.array(place[top], pa.int32())], ["cliente_id", "rank", "place"])


def _rank_customers(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rank customers whose rows follow each other; the last one of a batch may go on in the next."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch.column("cliente_id")
        if not len(names):
            continue
        if waiting and names[-1] == waiting[-1].column("cliente_id")[-1]:
            waiting.append(batch)
            continue
        cut = names.index(names[-1]).as_py()
        yield _ranked(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), k)
        waiting = [batch.slice(cut)]
    if waiting:
        yield _ranked(pa.Table.from_batches(waiting), k)


def recommend(bought: DataFrame, tiers: DataFrame, k: int = 10) -> DataFrame:
    """``cliente_id``, ``rank`` from 1 and ``sku`` of the ``k`` best parts for each customer in ``bought``.

    ``bought`` has distinct ``cliente_id`` and ``sku``.
    """
    popular = popular_parts(bought, tiers)
    customers = F.greatest(bought.select(F.count_distinct("cliente_id").alias("customers")).scalar(), F.lit(1))
    size = F.col("buyers") + F.lit(float(PRIOR_BUYERS))
    parts = popular.select("sku", F.col("place").cast("int").alias("place"), size.alias("size"), (PRIOR_BUYERS / size / customers).alias("leaning"))
    near = parts.join(companions(bought, popular), "sku", "left")
    none = F.array().cast("array<int>")
    lists = [F.coalesce(F.col(c).cast("array<int>"), none).alias(c) for c in ("places", "buyers", "both")]
    spoken_for = bought.select("cliente_id", "sku").join(near.select("sku", "place", "size", "leaning", *lists), "sku").drop("sku")
    # Parts that are only popular: no purchase of the customer's (place 0) and nobody who speaks for them.
    known = most_popular(bought, popular, k).select(
        "cliente_id", F.lit(0).alias("place"), F.lit(1.0).alias("size"), F.lit(0.0).alias("leaning"),
        F.col("places").cast("array<int>").alias("places"), F.col("buyers").cast("array<int>").alias("buyers"), F.array_repeat(F.lit(0), F.size("places")).alias("both"),
    )
    rows = spoken_for.unionByName(known).repartition("cliente_id").sortWithinPartitions("cliente_id")
    ranked = rows.mapInArrow(partial(_rank_customers, k=k), "cliente_id string, rank int, place int")
    return ranked.join(popular.select("place", "sku"), "place").select("cliente_id", "rank", "sku")


def hits(bought: DataFrame, listed: DataFrame) -> int:
    """How many parts ``listed`` for customers (``cliente_id``, ``sku``) their last orders hold."""
    return listed.join(bought.where("in_last").select("cliente_id", "sku"), ["cliente_id", "sku"], "left_semi").count()


def most_bought_list(bought: DataFrame, tiers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` parts with the most buyers that each customer lacks: what recommendations must measure up to."""
    popular = popular_parts(bought, tiers)
    rank = F.row_number().over(Window.partitionBy("cliente_id").orderBy("place"))
    return popular_unbought(bought, popular, k).join(popular, "sku").withColumn("rank", rank).where(F.col("rank") <= k).select("cliente_id", "rank", "sku")


def run_recommend_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommendations per customer, with those made without the last orders as ``test_sku``.

    A table ``hits`` beside the recommendations has how many parts of the last orders these and the
    most-bought list foresee.
    """
    root = output_root(spark, source_dir, "recommendations")
    tiers = read_export(spark, source_dir, PRICE_TIERS)
    bought = storage.write_and_read(spark, purchases(read_export(spark, source_dir, ORDER_LINES), tiers), f"{root}/purchases")
    earlier = bought.where("NOT last")
    tested = storage.write_and_read(spark, recommend(earlier, tiers), f"{root}/without_last_orders")
    found = [("similar customers", hits(bought, tested)), ("most bought", hits(bought, most_bought_list(earlier, tiers)))]
    storage.write_table(spark.createDataFrame(found, "method string, hits long"), f"{root}/hits")
    return recommend(bought, tiers).join(tested.withColumnRenamed("sku", "test_sku"), ["cliente_id", "rank"], "left")
