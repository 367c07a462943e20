"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Everything is a column expression. Positions of a pattern's matches come from the lengths
of the matches and of the text between them. Other long strings are tested as written in
the encoding they seem to have (hexadecimal, base 32 or base 64): are its characters
spread evenly (chi-squared), do high and low ones alternate as by chance (runs), are
neighbours unrelated (serial correlation)? Of those that pass, a string is reported if
ordinary writing would hardly look like it, with the share of false reports controlled
among strings of similar length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsflow.llm.scratch import written

#: Pattern, group whose length counts, and least length, in the order that ties take.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
DIGITS = "0123456789"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE64 = LETTERS + LETTERS.lower() + DIGITS + "+/"

#: Ordinary writing: chance that two letters are equal, how much more often pairs that
#: share a letter agree, and chance that the kind of character (capital, small letter,
#: digit, other) changes from one to the next.
EQUAL_LETTERS, SHARED_LETTERS, KIND_CHANGES = 0.066, 0.00104, 0.08
#: Deviation, in standard deviations, at which a randomness test fails (0.1 % two-sided).
FAILS = 3.29
#: Ends of the length classes that the share of false reports is controlled in.
LENGTH_CLASSES = (32, 64, 128)

SPAN = "start:int,kind:int,stop:int"


def _spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the leftmost matches in code points, without those whose group is short."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"), hits.alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<{SPAN},value:string>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        stop = start + F.char_length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    found = F.aggregate(parts, empty, step, lambda state: state["found"])
    return F.filter(found, lambda s: F.char_length(s["value"]) >= least)


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal value is below ``-z``, for any z (relative error 1e-7)."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + x / 2)
    terms = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)
    series = F.lit(terms[-1])
    for c in terms[-2::-1]:
        series = series * t + c
    half = t * F.exp(series - x * x) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def battery(token: Column) -> Column:
    """Tests of one string: ``random`` (no test finds a pattern) and ``p``, the chance that
    ordinary writing of its length looks at least as random."""
    body = F.translate(token, "-_", "+/")
    hexadecimal = body.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    base32 = body.rlike("^[A-Z2-7]+$")
    alphabet = F.when(hexadecimal, DIGITS + "abcdef").when(base32, LETTERS + "234567").otherwise(BASE64)
    text = F.when(hexadecimal, F.lower(body)).otherwise(body)
    size, length = F.char_length(alphabet).cast("double"), F.char_length(text).cast("double")
    codes = F.transform(F.split(text, ""), lambda c: F.position(c, alphabet).cast("double"))
    squares = _sum(F.transform(F.split(alphabet, ""), lambda c: F.pow(length - F.char_length(F.replace(text, c, F.lit(""))), F.lit(2.0))))
    uneven = (size / length * squares - length - (size - 1)) / F.sqrt(2 * (size - 1) * (length - 1) / length)

    high = F.transform(codes, lambda c: (c > size / 2).cast("double"))
    ups = _sum(high)
    changes = lambda a: _sum(F.zip_with(F.slice(a, F.lit(1), F.size(a) - 1), F.slice(a, F.lit(2), F.size(a) - 1), lambda x, y: (x != y).cast("double")))
    expected = 2 * ups * (length - ups) / length + 1
    runs = (changes(high) + 1 - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (length - 1), F.lit(0.01)))

    mean = _sum(codes) / length
    spread = _sum(F.transform(codes, lambda c: (c - mean) * (c - mean)))
    lagged = _sum(F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda x, y: (x - mean) * (y - mean)))
    serial = (lagged / F.greatest(spread, F.lit(1e-9)) + 1 / length) * F.sqrt(length)

    pairs = length * (length - 1) / 2
    equal = (squares - length) / 2
    fewer = (EQUAL_LETTERS * pairs - equal) / F.sqrt(
        pairs * EQUAL_LETTERS * (1 - EQUAL_LETTERS) + length * (length - 1) * (length - 2) * SHARED_LETTERS
    )
    kinds = F.split(F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0"), "")
    mixed = (changes(kinds) - KIND_CHANGES * (length - 1)) / F.sqrt((length - 1) * KIND_CHANGES * (1 - KIND_CHANGES))
    return F.struct(
        ((uneven < FAILS) & (F.abs(runs) < FAILS) & (F.abs(serial) < FAILS)).alias("random"),
        normal_tail((fewer + mixed) / 2**0.5).alias("p"),
    )


def _length_class(span: Column) -> Column:
    length = span["stop"] - span["start"]
    return sum(((length >= end).cast("int") for end in LENGTH_CLASSES), F.lit(0))


def _cutoffs(tested: DataFrame, false_share: float) -> dict[int, float]:
    """Largest p reported in each length class so that at most ``false_share`` of the
    reports are expected to be ordinary. Counts of p on a fixed logarithmic grid stand for
    the ranks, so a few hundred rows are all that leaves the executors."""
    each = tested.select(F.explode("candidates").alias("c")).select(
        F.col("c.class"), F.least(F.floor(-10 * F.log10(F.greatest("c.p", F.lit(1e-60)))), F.lit(600)).alias("bin")
    )
    counts = each.groupBy("class", "bin").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("class").orderBy(F.desc("bin"))
    ranked = counts.withColumn("below", F.sum("n").over(up_to)).withColumn("all", F.sum("n").over(Window.partitionBy("class")))
    top = F.pow(F.lit(10.0), -F.col("bin") / 10)  # largest p of the bin
    rows = ranked.where(top * F.col("all") <= false_share * F.col("below")).groupBy("class").agg(F.max(top).alias("p")).collect()
    return {r["class"]: r["p"] for r in rows}


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``), one row per document.

    ``base`` has the spans of the known forms, ``added`` those of random strings that
    overlap none of them; each is an array of ``start``, ``kind`` (number in ``KINDS``,
    then ``RANDOM``) and ``stop`` in code points, ordered by start, then kind. Null and
    empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    columns = [_spans(text, *rule, kind).alias(f"k{kind}") for kind, rule in enumerate(KINDS.values())]
    strings = _spans(text, CANDIDATE, 0, 20, len(KINDS)).alias("strings")
    plain = lambda a: F.transform(a, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    base = F.array_sort(plain(F.concat(*(f"k{k}" for k in range(len(KINDS))))))
    free = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    tested = F.transform(
        "free",
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"), _length_class(s).alias("class"), battery(s["value"]).alias("t")),
    )
    flat = F.transform("tested", lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind", "stop", "class")), s["t"]["p"].alias("p"), s["t"]["random"].alias("random")))
    scanned = written(
        docs.select("doc_id", *columns, strings).withColumn("base", base).withColumn("free", free)
        .withColumn("tested", tested).select("doc_id", "base", flat.alias("candidates")),
        "secret-spans",
    )
    cutoffs = _cutoffs(scanned, false_share)
    limit = lambda s: F.coalesce(*(F.when(s["class"] == k, F.lit(p)) for k, p in cutoffs.items()), F.lit(-1.0))
    return scanned.select("doc_id", "base", plain(F.filter("candidates", lambda s: s["random"] & (s["p"] <= limit(s)))).alias("added"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, RANDOM]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts, a digest of the known forms and the list of all spans for each document."""
    of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
