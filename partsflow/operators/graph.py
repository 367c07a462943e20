"""Connected components of a bipartite graph of entities and shared identifiers.

Entities that share an identifier are linked; links chain transitively. Labels start as
each entity's own id and repeatedly take the smallest label reachable through one
identifier, then jump to the label of their label. Each round is a few joins and
aggregations with map-side partial minima, so an identifier shared by a huge number of
entities costs one partial row per task. The labels are checkpointed every round to cut
the lineage, and the loop ends when no label changes; the final label of every entity is
the smallest id in its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.session import checkpoint_dir


def connected_components(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every entity with the smallest entity id of its component.

    ``entities`` has one column ``id`` (distinct); ``edges`` has ``id`` and ``ident``
    (an identifier the entity holds). Returns ``id`` and ``label``.
    """
    spark = entities.sparkSession
    checkpoint_dir(spark)
    edges = edges.select("id", "ident").distinct().checkpoint()
    labels = entities.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        ident_min = (
            edges.join(labels, "id").groupBy("ident").agg(F.min("label").alias("ident_label"))
        )
        proposed = (
            edges.join(ident_min, "ident")
            .select("id", F.col("ident_label").alias("label"))
            .unionByName(labels)
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        # Pointer jumping: adopt the label of one's label, which halves long chains.
        proposed = proposed.checkpoint()
        parents = proposed.select(F.col("id").alias("parent"), F.col("label").alias("parent_label"))
        jumped = (
            proposed.join(parents, proposed["label"] == parents["parent"], "left")
            .select(
                "id",
                F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"),
            )
            .checkpoint()
        )
        previous = labels.select("id", F.col("label").alias("previous_label"))
        changed = (
            jumped.join(previous, "id")
            .where(F.col("label") != F.col("previous_label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
