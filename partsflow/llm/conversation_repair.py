"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation may open with a system turn, after which user and assistant take turns, the
assistant last. Each turn is kept (K), given another role (R) or deleted (D), and empty turns can be
inserted (I). The cheapest edits are found by a depth-first branch and bound: an explicit
stack of partial repairs, a lower bound for what the turns behind each cost at least, the
best complete repair so far, and for every place a record of the best way to it, which
eliminates worse ones. What is left when the stack is empty is proved to be the best.

Turns are sorted over the whole table and worked on in pieces of bounded length. A piece that may be
part of a longer conversation is solved for each state it can begin and end in, and
pieces are joined afterwards, so many tasks share one very long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import map_batches
from partsflow.llm.scratch import written

WHITE = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5  # on top, for a turn that stops in mid-sentence and isn't deleted
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What a repaired conversation has come to: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)

Turn = tuple[str, int]  # the first letter of its role, and its fault
Repair = tuple[int, str]  # cost and edits


def moves(turn: Turn, state: int) -> list[tuple[int, str, int]]:
    """Cost, edit and next state of all that can be done with a turn."""
    initial, fault = turn
    found = [(COST["D"], "D", state)]
    if fault in (FINE, TRUNCATED):
        extra = CUT_OFF * (fault == TRUNCATED)
        found.append((COST["R"] + extra, "R", NEXT[state]))
        if (state, initial) in KEPT:
            found.append((COST["K"] + extra, "K", KEPT[state, initial]))
    return found


def bounds(turns: list[Turn], goals: tuple[int, ...]) -> list[list[float]]:
    """What the turns from each one on cost at least, for every state before it."""
    found = [[0 if s in goals else float("inf") for s in range(4)]]
    for k in range(len(turns), -1, -1):
        if k < len(turns):
            found.append([min(cost + found[-1][new] for cost, _, new in moves(turns[k], s)) for s in range(4)])
        for _ in range(3):  # inserted turns lead on to other states
            found[-1] = [min(found[-1][s], COST["I"] + found[-1][NEXT[s]]) for s in range(4)]
    return found[::-1]


def cheapest(turns: list[Turn], start: int = START, goals: tuple[int, ...] = COMPLETE) -> tuple[Repair, int] | None:
    """The cheapest repair that leads from ``start`` to one of ``goals``, and to which; of
    equally cheap ones that whose edits come first in ASCII order. None if nothing leads there."""
    least = bounds(turns, goals)
    if least[0][start] == float("inf"):
        return None
    best, end = (float("inf"), ""), None
    ways: dict[tuple[int, int], Repair] = {}
    stack = [(0, start, 0, "")]
    while stack:
        k, state, cost, edits = stack.pop()
        if (cost + least[k][state], edits) >= (best[0], best[1][: len(edits)] + "~"):
            continue
        if ways.get((k, state), best) <= (cost, edits):
            continue
        ways[k, state] = cost, edits
        if k == len(turns) and state in goals:
            best, end = min(((cost, edits), state), (best, end)) if end is not None else ((cost, edits), state)
        steps = [(COST["I"], "I", NEXT[state], k)]
        if k < len(turns):
            steps += [(*m, k + 1) for m in moves(turns[k], state)]
        steps.sort(key=lambda s: (s[0] + least[s[3]][s[2]], s[1]), reverse=True)  # the most promising is taken first
        stack += [(at, new, cost + more, edits + edit) for more, edit, new, at in steps]
    return best, end


# ------------------------------------------------------------------ pieces of conversations

PIECE = {"conv_id": "long", "part": "int", "piece": "int", "ways": "array<struct<start:int,goal:int,cost:long,edits:string>>", "faults": "array<long>",
         "initials": "string", "first_turn": "long", "last_turn": "long", "turns": "long"}
PIECE_ARROW = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])),
               pa.list_(pa.int64()), pa.string(), pa.int64(), pa.int64(), pa.int64()]


def _pieces(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Solve sorted turns in pieces of up to ``longest`` turns of one conversation."""
    part = TaskContext.get().partitionId()
    done, held, before = [], [], None
    pieces, opening = 0, True  # of the conversation at hand; whether it may have begun in the partition before

    def close(ends: bool) -> None:
        """``ends``: the conversation surely has no turns behind those held."""
        nonlocal held, pieces
        turns = [(initial, fault) for _, _, initial, fault in held]
        if ends and not pieces and not opening:
            pairs = [(START, COMPLETE)]
        else:
            pairs = [(start, (goal,)) for start in range(4) for goal in range(4)]
        ways = [(start, found[1], *found[0]) for start, goals in pairs if (found := cheapest(turns, start, goals))]
        numbers = [turn for _, turn, _, _ in held if turn is not None]
        letters = "".join(initial for initial, _ in turns)
        faults = [sum(f == kind for _, f in turns) for kind in (BLANK, DUPLICATE, TRUNCATED)]
        faults.append(sum(letters[k : k + 2] not in ("su", "ua", "au") for k in range(len(letters) - 1)))
        done.append((held[0][0], part, pieces, [dict(zip(("start", "goal", "cost", "edits"), w)) for w in ways], faults, letters[0] + letters[-1],
                     numbers[0] if numbers else None, numbers[-1] if numbers else None, len(set(numbers))))
        held, pieces = [], pieces + 1

    def batch() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(PIECE)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_ARROW)], list(PIECE))

    for rows in batches:
        for conv, turn, role, digest, last, first in zip(*(c.to_pylist() for c in rows.columns)):
            same = before is not None and before[0] == conv
            if held and (not same or len(held) >= longest):
                close(ends=not same)
            if before is not None and not same:
                pieces, opening = 0, False
            again = first is not None and ((turn, role, digest) == before[1:] if same else False)
            later = first is not None and turn is not None and (first["turn"] is None or first["turn"] < turn)
            fault = BLANK if not last else DUPLICATE if again or later else FINE if last in ".!?" else TRUNCATED
            held.append((conv, turn, role[:1] or " ", fault))
            before = conv, turn, role, digest
        yield batch()
    if held:
        close(ends=False)
    yield batch()


class Conversation:
    """Joins the pieces of one conversation, then applies the edits to its turns in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.best: dict[int, Repair] = {START: (0, "")}
        self.faults = [0, 0, 0, 0]
        self.initial, self.first_turn, self.last_turn, self.turns = None, None, None, 0
        self.repair: Repair | None = None

    def add(self, ways: list[dict], faults: list[int], initials: str, first_turn: int | None, last_turn: int | None, turns: int) -> None:
        new: dict[int, Repair] = {}
        for way in ways:
            if way["start"] in self.best:
                cost, edits = self.best[way["start"]]
                found = cost + way["cost"], edits + way["edits"]
                new[way["goal"]] = min(found, new.get(way["goal"], found))
        self.best = new
        self.faults = [a + b for a, b in zip(self.faults, faults)]
        self.faults[3] += self.initial is not None and self.initial + initials[0] not in ("su", "ua", "au")
        self.initial = initials[-1]
        if turns:
            self.turns += turns - (first_turn == self.last_turn)
            self.first_turn = first_turn if self.first_turn is None else self.first_turn
            self.last_turn = last_turn

    def start(self) -> None:
        self.repair = min(self.best[s] for s in COMPLETE if s in self.best)
        self.at, self.state, self.lines, self.digest = 0, START, 0, hashlib.sha256()

    def _write(self, role: str, text: str) -> None:
        self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
        self.lines += 1

    def _inserted(self) -> None:
        while self.repair[1][self.at : self.at + 1] == "I":
            self.state = NEXT[self.state]
            self._write(ROLE[self.state], "")
            self.at += 1

    def apply(self, role: str, text: str) -> None:
        self._inserted()
        edit = self.repair[1][self.at]
        self.at += 1
        if edit != "D":
            self.state = KEPT[self.state, role[:1]] if edit == "K" else NEXT[self.state]
            self._write(role if edit == "K" else ROLE[self.state], text)

    def result(self) -> tuple:
        if self.repair is None:
            self.start()
        self._inserted()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults, *self.repair, self.digest.hexdigest())


RESULT = {"conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string",
          "repaired_sha256": "string"}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation comes as its pieces, then its turns; none is held whole."""
    current, done = None, []
    for rows in batches:
        for conv, kind, role, text, *piece in zip(*(c.to_pylist() for c in rows.columns)):
            if current is None or current.conv_id != conv:
                if current:
                    done.append(current.result())
                current = Conversation(conv)
            if kind == 1:
                current.add(*piece)
            elif kind == 2:
                if current.repair is None:
                    current.start()
                current.apply(role, text)
        yield _results(done)
    if current:
        done.append(current.result())
    yield _results(done)


def _results(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [[]] * len(RESULT)
    done.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if t == "string" else pa.int64()) for c, t in zip(columns, RESULT.values())], list(RESULT))


def repair(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = 256) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken by number, nulls first; equal numbers by role, then by a digest of the text. A
    null role or text is one space, and an empty role counts as one. A turn's first fault counts: blank, a
    duplicate of an earlier role and text, or truncated (not ending in ``.``, ``!`` or ``?``). Blank
    and duplicate turns must go. ``conversations`` lists further ``conv_id`` to return, which may have no
    turns: those get zeros, no edits and the digest of an empty text. Other columns are ignored.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of neighbours in an
    ``illegal`` order; ``cost``; ``audit``, the letters of the edits in order; and
    ``repaired_sha256`` of the repaired ``role:text``, a line each.
    """
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    texts = texts.withColumn("digest", F.md5("text"))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]
    short = texts.select("conv_id", "turn", "role", "digest", F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("last"))
    short = written(short, "turn-ends")
    said = ["conv_id", "role", "digest"]
    first = short.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = short.join(first.withColumnsRenamed({c: f"f_{c}" for c in said}), [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in said], "left")
    ranges = known.select(*said[:1], "turn", "role", "digest", "last", "first").repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = map_batches(ranges, partial(_pieces, longest=piece_turns), ", ".join(f"{k} {v}" for k, v in PIECE.items()))
    parts = pieces.withColumn("kind", F.lit(1)).unionByName(texts.withColumn("kind", F.lit(2)), allowMissingColumns=True)
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id").distinct().withColumn("kind", F.lit(0)), allowMissingColumns=True)
    place = [order[0], F.asc("kind"), F.asc("part"), F.asc("piece"), *order[1:]]
    streamed = parts.repartition("conv_id").sortWithinPartitions(*place).select("conv_id", "kind", "role", "text", *list(PIECE)[3:])
    return map_batches(streamed, _repair, ", ".join(f"{k} {v}" for k, v in RESULT.items()))
