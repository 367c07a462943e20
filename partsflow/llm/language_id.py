"""Language identification that weighs several kinds of evidence.

A text's likelihood under each language (byte trigrams) is combined by Bayes' rule with
what the document declares in its markup, the suffix of its address, and how often its host has each
language. How far declarations and suffixes can be trusted is counted over all
documents, and so are the hosts: a host with few documents leans on its suffix, and that on the
whole corpus. Text that looks like none of the languages is assigned to none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import hashed_sample, map_batches, slices, text_bytes
from partsflow.llm.scratch import written

CELLS = 1 << 16
#: Neighbouring trigrams repeat each other's evidence; this share of it counts.
TEMPER = 0.2
#: Documents' worth of weight that a host's prior gets from the level above it.
PRIOR_WEIGHT = 20.0
UNKNOWN = "und"
#: Chance, before its text is read, that a document is in no language; so short texts stay.
UNKNOWN_PRIOR = 1e-9


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the byte trigrams of all texts, and where each text's begin."""
    data, offsets = text_bytes(texts)
    n = np.maximum(np.diff(offsets) - 2, 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    if not bounds[-1]:
        return np.zeros(0, np.uint16), bounds
    small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    code = small[:-2] | small[1:-1] << 8 | small[2:] << 16
    inside = np.ones(len(code), bool)
    for back in (1, 2):
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    return (code[inside] * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16), bounds


@dataclass
class LanguageModel:
    """Log-probabilities of trigram cells, a row for each language; the last is for no language."""

    languages: list[str]
    weights: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram cell occurs in the texts of each language."""
    for batch in slices(batches, "text"):
        cells, bounds = trigrams(batch.column("text"))
        coded = batch.column("lang").dictionary_encode()
        language = np.repeat(coded.indices.to_numpy().astype(np.int64), np.diff(bounds))
        found, n = np.unique(language * CELLS + cells, return_counts=True)
        yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(found // CELLS)), pa.array(found % CELLS), pa.array(n)], ["lang", "cell", "n"])


def fit(labelled: DataFrame, most_rows: int = 4000) -> LanguageModel:
    """Fit on at most ``most_rows`` of ``labelled`` (``doc_id``, ``text``, ``lang``), picked by a
    hash of the id. Rows without text or language are left out."""
    sample = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    rows = hashed_sample(sample, "doc_id", sample.count(), most_rows).select("text", "lang")
    # Texts are counted where they are; a number for each language and cell comes back.
    seen = map_batches(rows, _count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    cells = seen.groupBy("lang").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("n")).orderBy("lang").collect()
    languages = [r["lang"] for r in cells]
    counts = np.full((len(languages) + 1, CELLS), 0.1)
    for k, row in enumerate(cells):
        counts[k, row["cells"]] += row["n"]
    counts[-1] = 1
    return LanguageModel([*languages, UNKNOWN], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        cells, bounds = trigrams(batch.column("text"))
        scores = []
        for row in weights:
            total = np.concatenate([[0.0], np.cumsum(row[cells], dtype=np.float64)])
            scores.append(TEMPER * (total[bounds[1:]] - total[bounds[:-1]]))
        scores[-1] += np.log(UNKNOWN_PRIOR)
        kept = [batch.column(c) for c in ("doc_id", "declared", "suffix", "host")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(np.diff(bounds)), *map(pa.array, scores)], ["doc_id", "declared", "suffix", "host", "n", *(f"s{k}" for k in range(len(scores)))]
        )


def _to_shares(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn the log-weights in columns ``names`` into probabilities."""
    df = df.withColumn("_top", F.array_max(F.array(*names)))
    df = df.withColumns({n: F.exp(F.col(n) - F.col("_top")) for n in names})
    df = df.withColumn("_sum", sum((F.col(n) for n in names), F.lit(0.0)))
    return df.withColumns({n: F.col(n) / F.col("_sum") for n in names}).drop("_top", "_sum")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each of ``docs`` (``doc_id``, ``text``, ``declared``, ``suffix``, ``host``).

    Any of the last three may be null, which is no evidence. Returns ``doc_id``, ``language``
    (``und`` for text in none of the languages), its ``probability``, and ``accepted``:
    whether there is text (of three bytes at least) and a language for it. A model fitted
    without labelled rows accepts nothing.
    """
    size = len(model.languages)
    every = range(size)
    schema = "doc_id long, declared string, suffix string, host string, n long, " + ", ".join(f"s{k} double" for k in every)
    scored = written(map_batches(docs.select("doc_id", "text", "declared", "suffix", "host"), partial(_score, weights=model.weights), schema), "language-scores")
    weights = [f"p{k}" for k in every]
    soft = _to_shares(scored.where("n > 0").select("declared", "suffix", "host", *(F.col(f"s{k}").alias(f"p{k}") for k in every)), weights)
    sums = lambda name: [F.sum(f"p{k}").alias(f"{name}{k}") for k in every]
    whole = soft.agg(*sums("w")).first()
    total = [float(w or 0) + 1 for w in whole]
    prior = [t / sum(total) for t in total]

    # Chance of a declaration or suffix in each language: counts over all documents, smoothed.
    found = scored
    for name in ("declared", "suffix"):
        table = soft.where(F.col(name).isNotNull()).groupBy(name).agg(*sums(f"{name}_"))
        found = found.join(table, name, "left")
    hosts = soft.where("host IS NOT NULL").groupBy("host").agg(F.min("suffix").alias("of"), *sums("h"))
    above = soft.where("suffix IS NOT NULL").groupBy(F.col("suffix").alias("of")).agg(*sums("a"))
    add = lambda name: sum((F.coalesce(f"{name}{k}", F.lit(0.0)) for k in every), F.lit(0.0))
    # Sums have a column of their own: repeated for each language, they would make the generated code very long.
    hosts = hosts.join(above, "of", "left").withColumns({"all_h": add("h"), "all_a": add("a")})
    level = lambda name, k, upper: (F.coalesce(f"{name}{k}", F.lit(0.0)) + PRIOR_WEIGHT * upper) / (F.col(f"all_{name}") + PRIOR_WEIGHT)
    hosts = hosts.select("host", *(F.log(level("h", k, level("a", k, F.lit(prior[k])))).alias(f"host{k}") for k in every))
    found = found.join(hosts, "host", "left")
    evidence = [
        F.col(f"s{k}") + F.coalesce(f"host{k}", F.lit(float(np.log(prior[k]))))
        + sum((F.log((F.coalesce(f"{name}_{k}", F.lit(0.0)) + 1) / (total[k] + 1)) for name in ("declared", "suffix")), F.lit(0.0))
        for k in every
    ]
    weighed = _to_shares(found.select("doc_id", "n", *(e.alias(w) for e, w in zip(evidence, weights))), weights)
    best = F.array_max(F.array(*(F.struct(F.col(w).alias("p"), F.lit(name).alias("name")) for w, name in zip(weights, model.languages))))
    return weighed.select("doc_id", "n", best.alias("best")).select(
        "doc_id", F.col("best.name").alias("language"), F.col("best.p").alias("probability"),
        ((F.col("n") > 0) & (F.col("best.name") != UNKNOWN)).alias("accepted"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents with a ``lang`` they declare and a ``source`` that stands for their host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages (``page_id``, ``url``, ``html``) with the language their markup declares, the last
    part of their host's name, and the host; text is what lies outside tags, scripts and styles."""
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"(?s)<[^>]*>", " ")
    some = lambda c: F.when(c != "", F.lower(c))
    host = some(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").alias("doc_id"), text.alias("text"),
        some(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1)).alias("declared"),
        F.element_at(F.split(host, r"\."), -1).alias("suffix"), host.alias("host"),
    )
