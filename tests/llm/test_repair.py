"""Conversation repair against a plain search over all edits. All turns here are made up."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from tessera.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place int"  # the last two clash with the operator's own


def plain_search(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cheapest edits and their first order by always taking the cheapest way so far."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, letters
        role = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", i, role))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, state))
            if fault in (0, 3):
                more = 5 * (fault == 3)
                heapq.heappush(heap, (cost + 1 + more, letters + "R", i + 1, role))
                if initial == role or (initial == "s" and not state):
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, initial))


@pytest.mark.parametrize("block", [1, 3, 256])
def test_edits_equal_those_of_a_plain_search(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rng = random.Random(block)
    for _ in range(400):
        turns = [(rng.choice("uuaasx"), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randint(0, 14))]
        found = repair.Repair()
        for turn in turns:
            found.add(*turn)
        assert found.finished() == plain_search(turns)


def test_long_conversations_of_one_role_are_repaired_in_blocks():
    turns = [("u", 0)] * 1500
    found = repair.Repair()
    for turn in turns:
        found.add(*turn)
    assert found.finished() == (750, "KR" * 750)


def repaired(spark, rows):
    marked = repair.marked_turns(spark.createDataFrame([(*row, "x", 9) for row in rows], SCHEMA))
    repairs = repair.find_repairs(marked)
    return ({row.conv_id: tuple(row)[1:] for row in repairs.collect()}, [tuple(row) for row in repair.repaired_turns(marked, repairs).collect()],
            {row.conv_id: row.sha256 for row in repair.digest_turns(repair.repaired_turns(marked, repairs)).collect()})


def test_faults_are_found_and_mended(spark):
    found, turns, digests = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Yes!"),
        (2, 0, "user", "Hello?"), (2, 1, "user", "Hello?"), (2, 2, "user", " \t"), (2, 3, "user", "Sure."), (4, 0, "user", "I was about to"),
        (3, None, None, None), (None, 5, "user", "Who?"), (None, 5, "user", "Who?")])
    assert found == {1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 0, 3, 5, "KDDR"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     4: (0, 0, 0, 1, 0, 2, "D"), None: (0, 0, 1, 0, 1, 4, "DD")}
    assert sorted(turns, key=lambda row: (row[0] or 0, row[1])) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes!"), (2, 1, "user", "Hello?"), (2, 2, "assistant", "Sure.")]
    assert digests == {1: sha256(b"system:Be kind.\nuser:Hello?\nassistant:Yes!").hexdigest(), 2: sha256(b"user:Hello?\nassistant:Sure.").hexdigest()}


def test_an_empty_table_gives_no_rows(spark):
    assert repaired(spark, []) == ({}, [], {})
