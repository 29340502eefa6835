"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the counts of piece lengths matter for the plan. A pattern is a set of
lengths that fits one sequence; the configuration linear program asks for the
fewest patterns that cover all pieces. Multiplicative weights solve it: lengths
that lag behind weigh more, and a knapsack over the weights prices the next
pattern. The fractional plan is rounded down, and what is left is planned again
until it is a small share of all pieces; those are packed best-fit. Each piece then finds its place from its rank among those
of its length.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import small_batches, text_of, written

SEQUENCE_TOKENS = 1024
ROUNDS = 400
RATE = 8.0  # how fast a length that is well covered loses weight
AHEAD = 0.5  # a length this much better covered than the worst one waits
TOLERANCE = 0.01  # share of any length's pieces that the program may leave
RANK_ROWS = 20_000  # pieces of one length that one task ranks
# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_WHITE = 1000  # characters of white space in a row, from which on it is encoded on its own where need be


class ByteEncoder:
    """A fast encoder with the ids of a byte-level BPE ``tokenizer.json``; special tokens in texts get their own ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # The file writes each byte as a printable character; bytes without one follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = self._splitting(SPLIT)

    def _splitting(self, pattern: str):
        import tiktoken

        return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens=self.special)

    @cached_property
    def unsplit(self):
        """An encoder that merges a whole text as one word."""
        return self._splitting(r"(?s).+")

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # splitting gives up on very long white space, which is one word but for its last character
            parts, at = [], 0
            for run in re.finditer(f"{WHITE}{{{LONG_WHITE},}}", text):
                end = run.end() - (run.end() < len(text))
                parts += [self.encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), self.unsplit.encode_to_numpy(text[run.start():end])]
                at = end
            return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:], allowed_special="all")])


def cut(docs: DataFrame, tokenizer_path: str, end_id: int = 2, size: int = SEQUENCE_TOKENS, key: str = "doc_id",
        text: str = "text") -> DataFrame:
    """The pieces of every document's tokens with ``end_id`` after them.

    Only a document of more than ``size`` tokens is cut; its first piece takes
    what is over, so that all others fill a sequence.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_path)
        for batch in small_batches(batches):
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(value.as_py()), end_id).astype("<u4")
                first = len(ids) % size or size
                starts = [0, *range(first, len(ids), size)]
                rows += [(doc, i, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                         for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            columns = list(zip(*rows)) or [()] * 5
            types = (batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(qcol(key), text_of(text)).mapInArrow(
        pieces, f"doc_id {key_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def _priced(values: np.ndarray, lengths: np.ndarray, size: int) -> Counter:
    """The pattern of greatest value that fits ``size``, by dynamic programming over the tokens used."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for used in range(1, size + 1):
        best[used] = best[used - 1]
        fit = np.searchsorted(lengths, used, side="right")
        if fit:
            totals = best[used - lengths[:fit]] + values[:fit]
            i = int(totals.argmax())
            if totals[i] > best[used]:
                best[used], choice[used] = totals[i], i
    pattern, used = Counter(), size
    while used > 0:
        if choice[used] < 0:
            used -= 1
        else:
            pattern[int(lengths[choice[used]])] += 1
            used -= int(lengths[choice[used]])
    return pattern


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in order) and how many sequences use each, covering ``counts`` of pieces by length exactly."""
    pieces = Counter({length: count for length, count in counts.items() if count})
    whole = [((size,), pieces.pop(size))] if pieces[size] else []
    # Many lengths of few pieces each can leave the program little to repeat; best fit alone then needs fewer sequences.
    best = min(_programmed(pieces, size, rounds), _best_fit(+pieces, size), key=Counter.total)
    return sorted([*whole, *best.items()], reverse=True)


def _programmed(pieces: Counter, size: int, rounds: int) -> Counter:
    """Patterns and their uses from the linear program, with best fit for what rounding leaves."""
    left, made = +pieces, Counter()
    allowed = {length: count * TOLERANCE for length, count in left.items()}
    while any(count > allowed[length] for length, count in left.items()):
        before = left.total()
        for pattern, use in _program(left, size, rounds).most_common():
            # Rounded up as long as there are pieces, so that patterns of less than one use count too.
            times = min([math.ceil(use), *(left[n] // k for n, k in Counter(pattern).items())])
            if times:
                made[pattern] += times
                left.subtract({n: k * times for n, k in Counter(pattern).items()})
        left = +left
        if left.total() > before / 2:  # many lengths with few patterns in common, which best fit packs as full
            break
    return made + _best_fit(+left, size)


def _program(left: Counter, size: int, rounds: int) -> Counter:
    """Patterns and the fractional number of sequences of each, which cover no length more than once over."""
    lengths = np.array(sorted(left), int)
    wanted = np.array([left[n] for n in lengths], float)
    covered, uses = np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        lead = covered / wanted
        lead -= lead.min()
        # A scarce length that fits beside a common one would else be in every pattern and keep the steps small.
        pattern = _priced(np.where(lead > AHEAD, 0, lengths * np.exp(-lead * RATE)), lengths, size)
        items = np.array([pattern[n] for n in lengths], float)
        # As many sequences as it takes to cover a share of the scarcest of these lengths.
        step = float((wanted[items > 0] / items[items > 0]).min()) / 8
        covered += step * items
        uses[tuple(sorted(pattern.elements(), reverse=True))] += step
    scale = 1 / float((covered / wanted).max())
    return Counter({pattern: use * scale for pattern, use in uses.items()})


def _best_fit(left: Counter, size: int) -> Counter:
    """Patterns and their uses: each opens with the longest piece and is filled as full as the others allow."""
    made: Counter = Counter()
    while left:
        longest = max(left)
        left[longest] -= 1
        room, reach = size - longest, {0: ()}
        for length in sorted((+left), reverse=True):  # sums that the pieces can reach, longest pieces first
            if length > room:
                continue
            for total in sorted(reach, reverse=True):
                for k in range(1, min(left[length], (room - total) // length) + 1):
                    if total + k * length in reach:  # with no more pieces of this length, so all beyond is reached from there
                        break
                    reach[total + k * length] = reach[total] + (length,) * k
            if room in reach:
                break
        items = reach[max(reach)]
        pattern = (longest, *items)
        left[longest] += 1
        times = max(1, min(left[n] // k for n, k in Counter(pattern).items()))
        left.subtract({n: k * times for n, k in Counter(pattern).items()})
        left = +left
        made[pattern] += times
    return made


@dataclass
class Places:
    """For each length, runs of ranks with the sequence that the first gets and the offset that all get."""

    starts: dict[int, np.ndarray]
    sequences: dict[int, np.ndarray]
    offsets: dict[int, np.ndarray]

    @staticmethod
    def of(patterns: list[tuple[tuple[int, ...], int]]) -> Places:
        runs: dict[int, list[tuple[int, int, int]]] = {}
        taken: Counter = Counter()
        sequence = 0
        for pattern, times in patterns:
            offset = 0
            for length in pattern:
                runs.setdefault(length, []).append((taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        columns = {length: np.array(run, np.int64).T for length, run in runs.items()}
        return Places(*({length: c[i] for length, c in columns.items()} for i in range(3)))

    def find(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.starts[length], ranks, side="right") - 1
        return self.sequences[length][run] + ranks - self.starts[length][run], self.offsets[length][run]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, size: int = SEQUENCE_TOKENS, key: str = "doc_id",
         text: str = "text", rank_rows: int = RANK_ROWS) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the tokens
    of its document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in it. A
    null text counts as empty and is packed as its end token; repeated rows are
    packed each; other columns are ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = written(spark, cut(docs, tokenizer_path, end_id, size, key, text), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    places = Places.of(plan(counts, size))
    # Ranks by length, in parts small enough for one task: the order inside a part, after all parts before it.
    parts = max(1, math.ceil(max(counts.values(), default=1) / rank_rows))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = dealt.groupBy("length", "part").count() \
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count")
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "part"]) \
        .withColumn("rank", F.col("own") + F.col("before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for one in np.unique(lengths):
            rows = np.flatnonzero(lengths == one)
            out[rows, 0], out[rows, 1] = places.find(int(one), ranks[rows])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("place", placed("length", "rank")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
