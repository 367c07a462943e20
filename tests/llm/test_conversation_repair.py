"""Conversation repairs against trying every combination of edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from partsflow.llm import conversation_repair as repair


def expected(rows: list[tuple[str, str]], inserts: int = 2) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and lines of the best repair, after trying every combination of edits."""
    marked, seen = [], set()
    for row in rows:
        marked.append((*row, "again") if row in seen else row)
        seen.add(row)

    def tried(rows, inserts):
        if inserts:
            for role in ("user", "assistant"):
                for cost, edits, lines in tried(rows, inserts - 1):
                    yield cost + 5, "I" + edits, [(role, ""), *lines]
        if not rows:
            yield 0, "", []
            return
        role, text, *again = rows[0]
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        for cost, edits, lines in tried(rows[1:], inserts):
            yield cost + 2, "D" + edits, lines
            if end and not again:
                extra = 0 if end[-1] in ".!?" else 5
                yield cost + extra, "K" + edits, [(role, text), *lines]
                for new in ("user", "assistant"):
                    yield cost + extra + 1, "R" + edits, [(new, text), *lines]

    allowed = (r for r in tried(marked, inserts) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in r[2])))
    return min(allowed)


@pytest.mark.parametrize("piece_turns", [256, 2])
def test_repairs_are_the_cheapest(spark, piece_turns):
    pick = random.Random(5)
    said = {k: [(pick.choice(["user", "user", "assistant", "assistant", "system", "tool"]), pick.choice(["Yes.", "No!", "Why", " \t", f"{k}?"])) for _ in range(pick.randint(1, 5))]
            for k in range(120)}
    rows = [(k, n * 2, role, text) for k, turns in said.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    found = repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5), piece_turns=piece_turns)
    found = {r["conv_id"]: r for r in found.collect()}
    assert found.keys() == said.keys()
    for k, turns in said.items():
        cost, edits, lines = expected(turns)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert (found[k]["cost"], found[k]["audit"], found[k]["repaired_sha256"]) == (cost, edits, digest), turns
        blank = sum(not t.strip() for _, t in turns)
        duplicate = sum(t.strip() != "" and (r, t) in turns[:n] for n, (r, t) in enumerate(turns))
        cut = sum(t == "Why" and (r, t) not in turns[:n] for n, (r, t) in enumerate(turns))
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert [found[k][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [len(turns) - 1, blank, duplicate, cut, illegal]


def test_a_long_conversation_is_the_same_in_pieces(spark):
    pick = random.Random(7)
    rows = [(1, n, pick.choice(["user", "assistant", "user", "system"]), pick.choice([f"{n}.", f"{n}.", f"{n}", "Yes.", ""])) for n in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, cut = repair.repair(turns.coalesce(1), piece_turns=1000).collect(), repair.repair(turns.repartition(8), piece_turns=30).collect()
    assert whole == cut and whole[0]["cost"] > 0


def test_unusual_turns(spark):
    schema = "conv_id long, turn long, role string, text string, kind string, part string"
    rows = [(1, None, "user", "Hello."), (1, None, "user", "Hello."), (1, 4, "assistant", "Hi."), (2, None, None, None), (3, 7, "", "No role."),
            (4, 1, "user", "x" * 2_000_000 + "."), (4, 2, "assistant", "y."), (None, 1, "user", "Nobody.")]
    turns = spark.createDataFrame([(*r, "k", "p") for r in rows], schema)
    others = spark.createDataFrame([(9,), (9,), (1,)], "conv_id long")
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for r in repair.repair(turns, others).collect()}
    assert found == {1: (0, 0, 1, 0, 1, 2, "KDK"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, "KK"),
                     9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "D")}
    assert repair.repair(turns.limit(0)).count() == 0
    assert repair.repair(turns.limit(0), others).where("conv_id = 9").first()["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
