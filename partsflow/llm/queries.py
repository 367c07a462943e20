"""The corpus operators applied to whole tables, each a function of ``(spark, source_dir)``.

``source_dir`` holds the tables ``documents``, ``pages`` and ``embeddings`` as Parquet.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm import (
    graph_search, language_id, line_dedup, mixing, pivot_index, quality, secret_scan, sentence_pieces, shingle_join, token_store, warc, whitening,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as byte-level token ids and describe each from the files."""
    files = token_store.write_tokens(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)
    return token_store.read_documents(files)


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids, decode them, and digest both."""
    return sentence_pieces.encode_documents(
        table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), end_id=2,
        outputs=("n_tokens", "ids_sha256", "decoded_sha256"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents so that each source comes near its share of words."""
    mixed = mixing.mix(table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents, as counts, a digest and a list of spans."""
    return secret_scan.secret_digests(secret_scan.find_secrets(table(spark, source_dir, "documents")))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then describe each from the archives and the merged index."""
    captures = warc.write_archives(table(spark, source_dir, "pages"))
    records = warc.read_archives(captures, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    # Spark takes the records for as few as the archives they come from, and would send all of them everywhere.
    return records.hint("merge").join(captures.select("page_id", "url_key", "offset", "length"), "page_id")


def lines_repeated(spark: SparkSession, source_dir: str) -> DataFrame:
    """For all documents, how many lines they have and which repeat earlier ones."""
    docs = table(spark, source_dir, "documents")
    counted = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.join(line_dedup.repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed")
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by similar sets of five-word shingles."""
    return shingle_join.near_duplicates(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, source_dir, "embeddings")
    return graph_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all embeddings by a cosine of 0.95 or more."""
    return pivot_index.near_vectors(table(spark, source_dir, "embeddings"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents, from their text, declared language and source."""
    docs = table(spark, source_dir, "documents")
    return language_id.identify(language_id.document_evidence(docs), language_id.fit(docs))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their first eight whitened components."""
    white = whitening.whiten(table(spark, source_dir, "embeddings"), components=8)
    return white.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of all documents, learned from the labels of three quarters of their ids."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = quality.score(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all web pages, from their text, markup, address suffix and host; texts of
    known language are those of the documents."""
    model = language_id.fit(table(spark, source_dir, "documents"))
    return language_id.identify(language_id.page_evidence(table(spark, source_dir, "pages")), model).withColumnRenamed("doc_id", "page_id")
