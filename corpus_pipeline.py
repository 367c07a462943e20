"""From raw documents to token ids for training, in stages.

Each stage takes the documents that the one before it kept, and its table is written before
the next one starts. ``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``; any further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm import language_id, line_dedup, mixing, sentence_pieces, shingle_join
from partsflow.llm.batches import unused
from partsflow.llm.queries import table, tokenizer_file
from partsflow.llm.scratch import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the languages of the corpus."""
    found = language_id.identify(language_id.document_evidence(docs), language_id.fit(docs))
    return docs.join(found.where("accepted").select("doc_id"), "doc_id", "left_semi")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that earlier ones have.

    Near-duplicates of an earlier document, which the next stage drops, are told first: their lines don't
    count as earlier ones, as they would be lost with them.
    """
    lines = line_dedup.line_table(docs)
    compared = written(line_dedup.possible_copies(lines), "possible-copies")
    groups = shingle_join.near_duplicates(docs.join(compared, "doc_id", "left_semi"))
    copies = written(groups.where("doc_id != component_id").select("doc_id", "component_id"), "copies")
    shorter = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs, lines=lines, copies=copies))
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, and all others."""
    groups = shingle_join.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never or twice."""
    doc, copies = unused(docs, "doc"), unused(docs, "copies")
    taken = mixing.mix(docs).where("copies > 0").select(F.col("doc_id").alias(doc), F.array_repeat(F.lit(True), F.col("copies").cast("int")).alias(copies))
    return docs.join(taken, F.col("doc_id") == F.col(doc)).select(*docs.columns, F.explode(copies).alias(copies)).drop(copies)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, closed by the end id."""
    return sentence_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), end_id=2, outputs=("ids", "n_tokens"))


STAGES = [
    ("languages", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
