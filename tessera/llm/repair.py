"""Conversations repaired with the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant
turns by turns. Turns are kept, given another role, deleted, or inserted empty.
The search for the cheapest edits is an iterative-deepening A*: it walks through
the turns depth first, in the order of the edits' letters, and gives up where
the cost so far and the least cost of the rest exceed a bound. A table keeps
what has been proven about the rest from each state that failed. While nothing
is found, the bound rises to the least cost that is still possible. So the first
way through is a cheapest one, and the first of those in the order of letters.

Long conversations are read in blocks. For each role that a block may end with,
only the best edits up to there go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import written

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5  # of a truncated turn that isn't deleted
BLOCK_TURNS = 256

# What is wrong with a turn, the first that applies.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# The last turn of what has been repaired so far, by the role's initial; "" before the first turn.
STATES = ("", "s", "u", "a")
GOOD_ENDS = frozenset({"", "a"})
ROLES = {"u": "user", "a": "assistant"}


def due(state: str) -> str:
    """The initial of the role that is due after ``state``, but for a system turn at the start."""
    return "a" if state == "u" else "u"


def edits(state: str, turn: tuple[str, int] | None) -> Iterator[tuple[str, int, str, int]]:
    """Letter, cost, next state and turns used up of each edit, in the order of letters. ``turn``: initial and fault; None after the last."""
    fault = turn[1] if turn else FINE
    if turn:
        yield DELETE, COST[DELETE], state, 1
    yield INSERT, COST[INSERT], due(state), 0
    if turn and fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if turn[0] == due(state) or (turn[0] == "s" and not state):
            yield KEEP, COST[KEEP] + more, turn[0], 1
        yield REROLE, COST[REROLE] + more, due(state), 1


@lru_cache(maxsize=100_000)
def cheapest(turns: tuple[tuple[str, int], ...], state: str, ends: frozenset[str]) -> tuple[int, str] | None:
    """Cost and letters of the best edits of ``turns`` that lead from ``state`` to one of ``ends``; None if none do."""
    n = len(turns)
    least = [0] * (n + 1)  # a faulty turn costs a deletion at least
    system = [False] * (n + 1)  # whether a system turn could still be kept
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (COST[DELETE] if turns[i][1] else 0)
        system[i] = system[i + 1] or (turns[i][0] == "s" and turns[i][1] in (FINE, TRUNCATED))
    proven: dict[tuple[int, str], float] = {}

    def rest(i: int, state: str) -> float:
        """What the turns from ``i`` on cost at least."""
        if not ends & {"u", "a"} and not (state in ends or (state == "" and system[i])):
            return inf
        return proven.get((i, state), least[i])

    def walk(i: int, state: str, left: float) -> list[str] | None:
        if i == n and state in ends:
            return []
        if rest(i, state) > left:
            return None
        possible = inf
        for letter, cost, after, used in edits(state, turns[i] if i < n else None):
            if cost + rest(i + used, after) <= left:
                found = walk(i + used, after, left - cost)
                if found is not None:
                    found.append(letter)
                    return found
            possible = min(possible, cost + rest(i + used, after))
        proven[i, state] = max(possible, rest(i, state))
        return None

    while (bound := rest(0, state)) < inf:
        found = walk(0, state, bound)
        if found is not None:
            return int(bound), "".join(reversed(found))
    return None


@dataclass
class Repair:
    """The best edits of a conversation that is read turn by turn."""

    ways: dict[str, tuple[int, str]] = field(default_factory=lambda: {"": (0, "")})  # cost and letters by the state they lead to
    block: list[tuple[str, int]] = field(default_factory=list)

    def add(self, initial: str, fault: int) -> None:
        if len(self.block) == BLOCK_TURNS:
            self._go_on([frozenset({state}) for state in STATES])
        self.block.append((initial, fault))

    def finished(self) -> tuple[int, str]:
        self._go_on([GOOD_ENDS])
        return min(self.ways.values())

    def _go_on(self, ends: list[frozenset[str]]) -> None:
        turns, ways = tuple(self.block), {}
        for end in ends:
            found = [(cost + more[0], letters + more[1]) for state, (cost, letters) in self.ways.items() if (more := cheapest(turns, state, end))]
            if found:
                ways[min(end)] = min(found)
        self.ways = ways
        self.block.clear()


def marked_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns with their ``place`` in the conversation (from 1) and ``fault``, written to the shared folder.

    A turn is blank if it says nothing but white space, a duplicate if role and
    text stood earlier in the conversation, and truncated if it doesn't end with
    a full stop, an exclamation or a question mark. Null roles and texts count
    as empty. Null turn numbers come first; equal ones are ordered by role and text.
    """
    rows = turns.select(qcol(key).alias("conv_id"), qcol(turn).alias("turn"), F.coalesce(qcol(role), F.lit("")).alias("role"),
                        F.coalesce(qcol(text), F.lit("")).alias("text"))
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")).alias("copy")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")).alias("place")
    fault = F.when(said == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    # Dealt out by conversation once, which serves both windows.
    found = rows.repartition("conv_id").select("*", earlier).select("*", place)
    return written(turns.sparkSession, found.select("conv_id", "place", "turn", "role", "text", fault.alias("fault")), "marked_turns")


def find_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of :func:`marked_turns`.

    One row per conversation: ``conv_id``, ``gaps`` (turn numbers that are
    missing between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles
    may not follow each other), and ``cost`` and ``edits``, a letter each: D
    deletes, I inserts an empty turn, K keeps, R gives the role that is due.
    Turns stream through a task without their texts.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, repair, done, key_type = None, None, [], None

        def close() -> None:
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            done.append((conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, *repair.finished()))

        def taken() -> pa.RecordBatch:
            types = (key_type, *[pa.int64()] * 6, pa.string())
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [()] * 8, types)], names=names)
            done.clear()
            return out

        for batch in batches:
            key_type = batch.column(0).type
            for now, place, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if repair:
                        close()
                    conv, repair, faults, illegal, before, numbers = now, Repair(), [0] * 4, 0, None, None
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                if turn is not None:  # first and last number, and how many different ones
                    numbers = (numbers[0], turn, numbers[2] + (turn != numbers[1])) if numbers else (turn, turn, 1)
                faults[fault] += 1
                before = initial
                repair.add(initial, fault)
            yield taken()
        if repair:
            close()
            yield taken()

    rows = marked.select("conv_id", "place", F.col("turn").cast("bigint"), F.substring("role", 1, 1).alias("initial"), "fault")
    key_type = marked.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        find, f"conv_id {key_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits string")


def repaired_turns(marked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of :func:`marked_turns` after the edits of :func:`find_repairs`: ``conv_id``, ``place`` (from 1), ``role``, ``text``.

    The rows of a conversation lie together and in order. One whose turns are all deleted has none.
    """
    key_type = marked.schema["conv_id"].dataType.simpleString()

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, state, place = iter(""), "", 0
        for batch in batches:
            out = []

            def put(conv: object, role: str, text: str) -> None:
                nonlocal state, place
                place, state = place + 1, role[:1]
                out.append((conv, place, role, text))

            def inserted(conv: object) -> str:
                """The next letter that isn't an insertion, after those before it."""
                while (letter := next(letters, "")) == INSERT:
                    put(conv, ROLES[due(state)], "")
                return letter

            for conv, at, last, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if at == 0:
                    letters, state, place = iter(text), "", 0
                    continue
                letter = inserted(conv)
                if letter != DELETE:
                    put(conv, role if letter == KEEP else ROLES[due(state)], text)
                if last:
                    inserted(conv)
            types = (batch.column(0).type, pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, types)], names=["conv_id", "place", "role", "text"])

    # The edits go before the turns that they are for.
    last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    rows = repairs.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("edits").alias("text")) \
        .union(marked.select("conv_id", "place", "role", "text"))
    return rows.repartition("conv_id").select("conv_id", "place", last.alias("last"), "role", "text") \
        .sortWithinPartitions("conv_id", "place").mapInArrow(change, f"conv_id {key_type}, place bigint, role string, text string")


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's turns as lines ``role:text``. ``turns`` as :func:`repaired_turns` gives them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        now, key_type = None, None

        def row(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv for conv, _ in found], key_type), pa.array([h.hexdigest() for _, h in found], pa.string())],
                                              names=["conv_id", "sha256"])

        for batch in batches:
            key_type, done = batch.column(0).type, []
            for conv, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    if now:
                        done.append(now)
                    now = conv, sha256()
                else:
                    now[1].update(b"\n")
                now[1].update(f"{role}:{text}".encode())
            yield row(done)
        if now:
            yield row([now])

    return turns.mapInArrow(read, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
