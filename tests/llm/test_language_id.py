"""Languages by a plain version of the rule, and of web pages with known answers (all made up)."""

from __future__ import annotations

import collections
import math
import os

import pytest

from partsflow.llm import language_id as li

ENGLISH = "the words of the other thing were there for the one that is "
FRENCH = "les mots de la chose que nous avons pour une autre est aussi "


def plain(docs: list[tuple], model: li.LanguageModel) -> dict[int, tuple[str, float]]:
    """Language and probability of (id, text, declared, suffix, host) by the rule, a document at a time."""
    names, out = model.languages, {}

    def shares(logs: list[float]) -> list[float]:
        parts = [math.exp(v - max(logs)) for v in logs]
        return [p / sum(parts) for p in parts]

    likely = {}
    for key, text, *_ in docs:
        data = (text or "").encode().lower()
        cells = [((data[k] | data[k + 1] << 8 | data[k + 2] << 16) * 2654435761 % 2**32) >> 16 for k in range(len(data) - 2)]
        likely[key] = [li.TEMPER * sum(float(w[c]) for c in cells) for w in model.weights]
        likely[key][-1] += math.log(li.UNKNOWN_PRIOR)
    whole, tables = [0.0] * len(names), [collections.defaultdict(lambda: [0.0] * len(names)) for _ in range(3)]
    suffix_of = {}
    for key, text, *kinds in docs:
        if len((text or "").encode()) > 2:
            for k, share in enumerate(shares(likely[key])):
                whole[k] += share
                for table, kind in zip(tables, kinds):
                    table[kind][k] += share * (kind is not None)
            suffix_of[kinds[2]] = kinds[1]
    total = [w + 1 for w in whole]
    prior = [t / sum(total) for t in total]
    smooth = lambda counts, upper: [(c + li.PRIOR_WEIGHT * u) / (sum(counts) + li.PRIOR_WEIGHT) for c, u in zip(counts, upper)]
    for key, text, declared, suffix, host in docs:
        host_prior = prior
        if host in tables[2] and host is not None:
            above = suffix_of[host]
            host_prior = smooth(tables[2][host], smooth(tables[1][above] if above else [0.0] * len(names), prior))
        logs = [likely[key][k] + math.log(host_prior[k]) + sum(
            math.log(((table[kind][k] if kind in table and kind is not None else 0.0) + 1) / total[k]) - math.log((total[k] + 1) / total[k])
            for table, kind in zip(tables, (declared, suffix))) for k in range(len(names))]
        chance = shares(logs)
        out[key] = max(zip(chance, names))[::-1]
    return out


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH * 5, "en"), (2, FRENCH * 5, "fr"), (3, "", "en"), (4, FRENCH, None), (5, None, "fr")]
    return li.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_evidence_adds_up_as_by_the_plain_rule(spark, model):
    docs = [(1, ENGLISH, "en", "com", "a.com"), (2, FRENCH, "fr", "fr", "b.fr"), (3, "no", None, "fr", "b.fr"), (4, FRENCH, "en", "com", "a.com"), (5, "Une", None, None, None),
            (6, None, "fr", "fr", "c.fr"), (7, "#%# 55 " * 50, "en", "com", "new.com"), (8, "mot", "xx", "com", "a.com"), (9, ENGLISH[:9], None, "com", "a.com")]
    found = li.identify(spark.createDataFrame(docs, "doc_id long, text string, declared string, suffix string, host string"), model).collect()
    wanted = plain(docs, model)
    assert len(found) == len(docs)
    for row in found:
        assert (row["language"], row["probability"]) == (wanted[row["doc_id"]][0], pytest.approx(wanted[row["doc_id"]][1], rel=1e-6)), row
        assert row["accepted"] == (row["doc_id"] not in (3, 6) and row["language"] != li.UNKNOWN)  # two of them have under three bytes


def test_pages(spark, model):
    page = lambda text, lang="": f"<html{lang}><style>p {{the}}</style><script>the()</script><body><p class='the other'>{text}</p></body></html>"
    pages = [(k, f"https://www.journal.fr/{k}", page(FRENCH, ' lang="fr"')) for k in range(30)] + [(100 + k, f"http://news.example.com:80/{k}", page(ENGLISH, " lang=en-GB")) for k in range(30)]
    # Text that either language could have goes by the host, by its suffix where the host is new, or by the markup.
    pages += [(200, "https://www.journal.fr/x", page("1999")), (201, "https://new.fr/", page("1999")), (202, "http://news.example.com/x", page("1999")),
              (203, None, page("1999", ' lang="fr"')), (204, "no address", None), (205, "https://www.journal.fr/y", page(ENGLISH))]
    evidence = li.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r["doc_id"]: (r["language"], r["accepted"]) for r in li.identify(evidence, model).collect()}
    assert {found[k] for k in range(30)} == {("fr", True)} and {found[100 + k] for k in range(30)} == {("en", True)}
    assert [found[k][0] for k in (200, 201, 202, 203, 205)] == ["fr", "fr", "en", "fr", "en"] and not found[204][1]


def test_given_pages_mostly_have_the_language_they_declare(spark):
    docs, pages = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{t}.parquet")) for t in ("documents", "pages"))
    evidence = li.page_evidence(pages)
    found = li.identify(evidence.withColumn("declared", evidence["suffix"]), li.fit(docs)).join(evidence.select("doc_id", "declared"), "doc_id").collect()
    assert sum(r["language"] == r["declared"] for r in found) > 0.95 * len(found)
