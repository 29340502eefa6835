"""A range coder for token ids, with a mixture of what two, one or no ids before them foretell.

A block of ids is coded on its own: it starts with nothing learned. For each id
there are two guesses, what last followed the two ids before it and what last
followed the one before it, and the share of every id in the whole batch. A
guess weighs as much as guesses that had been as reliable proved right earlier
in the block. The mixture gives each id its part of the coder's range.

All blocks of a batch advance together, an id at a time, so that each step is a
few array operations over as many blocks as there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024
ID_BITS = 24  # that an id may have
SLOT_BITS = 9  # of each block's table of followers, one for each order
SURE_BITS = 2
SURE = (1 << SURE_BITS) - 1  # greatest reliability of a guess
GUESS_BITS, SHARE_BITS = 12, 20  # of the parts that the guesses, and the shares of all ids, divide a range into
LEAST, MOST = 1 << GUESS_BITS - 5, (1 << GUESS_BITS) - (1 << GUESS_BITS - 5)  # weight of a guess
FINE = 4  # further bits that weights are kept with
LEARNING = 5  # a weight moves by 1/32 of the way to each outcome
WORD, FULL, ONE = np.uint64(32), np.uint64(1 << 32), np.uint64(1)
ODD = np.uint32(0x9E3779B1)


class Followers:
    """What each block has learned of the ids that follow others. Row 0 is for two ids before, row 1 for one."""

    def __init__(self, blocks: int):
        self.cells = np.zeros(2 * blocks << SLOT_BITS, np.uint32)  # an id and how sure it is
        even = 1 << GUESS_BITS + FINE - 2
        self.weights = np.full(blocks << 2 * SURE_BITS + 1, even << 16 | even, np.uint32)  # of the first and the second guess, 16 bits each
        self.contexts, self.mixed = np.zeros((2, blocks), np.uint32), np.zeros(blocks, np.uint32)
        self.tables = np.arange(2 * blocks).reshape(2, blocks) << SLOT_BITS
        self.rows = np.arange(blocks) << 2 * SURE_BITS + 1

    def guess(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: both guesses, and where in the range each of them ends."""
        self.at = self.tables[:, :n] + (self.contexts[:, :n] >> np.uint32(32 - SLOT_BITS))
        self.found = self.cells[self.at]
        self.sure = self.found & np.uint32(SURE)
        self.guesses = self.found >> np.uint32(SURE_BITS)
        alike = self.guesses[0] == self.guesses[1]
        self.at_weight = self.rows[:n] + ((self.sure[0] << np.uint32(SURE_BITS + 1)) + (self.sure[1] << np.uint32(1)) + alike)
        both = self.weights[self.at_weight]
        self.weight = (both >> np.uint32(16)).astype(np.int32), (both & np.uint32(0xFFFF)).astype(np.int32)
        two, one = self.weight[0] >> FINE, self.weight[1] >> FINE
        one = (((1 << GUESS_BITS) - two) * one >> GUESS_BITS) * ~alike
        return self.guesses, two.astype(np.uint64), (two + one).astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that :meth:`guess` guessed."""
        n, hit = len(ids), self.guesses == ids
        two, one = (weight + (right * np.int32(MOST - LEAST << FINE) + np.int32(LEAST << FINE) - weight >> LEARNING) for weight, right in zip(self.weight, hit))
        one = np.where(hit[0], self.weight[1], one)  # the second guess counts where the first fails
        self.weights[self.at_weight] = two << 16 | one
        # A guess that fails loses half its reliability, and its place once it has none.
        failed = np.where(self.sure > 0, self.found - (self.sure + np.uint32(1) >> np.uint32(1)), ids << np.uint32(SURE_BITS))
        self.cells[self.at] = np.where(hit, self.found + (self.sure < SURE), failed)
        mixed = ids * ODD
        self.contexts[0, :n] = (self.mixed[:n] ^ mixed >> np.uint32(13)) * ODD
        self.contexts[1, :n] = mixed
        self.mixed[:n] = mixed


class Ranges:
    """The part of the number line that each block has come to: 64 bits of its lower end, and its width."""

    def __init__(self, blocks: int):
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max)

    def settled(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The blocks whose range has become narrow, and the 32 bits that each of them then has for good.

        A narrow range that lies across a border keeps the larger side of it, so nothing is ever carried.
        """
        rows = np.flatnonzero(self.width[:n] < FULL)
        low, width = self.low[rows], self.width[rows]
        last = low + (width - ONE)
        border = last >> WORD << WORD
        across = np.flatnonzero(border > low)
        if len(across):
            above, below = last[across] - border[across] + ONE, border[across] - low[across]
            low[across] = np.where(above > below, border[across], low[across])
            width[across] = np.maximum(above, below)
        self.low[rows], self.width[rows] = low << WORD, width << WORD
        return rows, low >> WORD


@dataclass
class Shares:
    """The part of a range that each id of a batch gets for how often it occurs."""

    ids: np.ndarray  # in order
    ends: np.ndarray

    @staticmethod
    def of(ids: np.ndarray) -> Shares:
        counts = np.bincount(ids)
        distinct = np.flatnonzero(counts).astype(np.uint32)
        counts = counts[distinct]
        most = 1 << SHARE_BITS - 1
        if len(distinct) > most:
            raise ValueError(f"more than {most} different ids in one batch")
        if len(ids) > most:
            counts = np.maximum(1, counts * (most / len(ids))).astype(np.int64)
        ends = np.cumsum(counts)
        return Shares(distinct, ((ends << SHARE_BITS) // max(1, int(counts.sum()))).astype(np.uint64))

    @property
    def starts(self) -> np.ndarray:
        return np.r_[np.uint64(0), self.ends[:-1]]


def _steps(ids: int, block_ids: int) -> tuple[int, np.ndarray]:
    """The number of blocks, and how many of them have an id at each step; only the last may be short."""
    blocks = -(-ids // block_ids)
    short = ids - (blocks - 1) * block_ids
    return blocks, np.where(np.arange(min(ids, block_ids)) < short, blocks, blocks - 1)


def encode(ids: np.ndarray, shares: Shares, block_ids: int = BLOCK_IDS) -> list[np.ndarray]:
    """The code of each block of ``ids``, as 32-bit words."""
    if len(ids) and int(ids.max()) >> ID_BITS:
        raise ValueError(f"an id has more than {ID_BITS} bits")
    blocks, steps = _steps(len(ids), block_ids)
    table = np.zeros((blocks, block_ids), np.uint32)
    table.reshape(-1)[:len(ids)] = ids
    table = np.ascontiguousarray(table.T)
    starts, sizes = np.zeros((2, int(ids.max(initial=0)) + 1), np.uint64)
    starts[shares.ids], sizes[shares.ids] = shares.starts, shares.ends - shares.starts
    followers, ranges = Followers(blocks), Ranges(blocks)
    words, used = np.empty((blocks, 2 * block_ids + 1), np.uint32), np.zeros(blocks, np.int64)
    for now, n in zip(table, steps):
        now = now[:n]
        guesses, two_ends, one_ends = followers.guess(n)
        two, one = guesses == now
        unit = ranges.width[:n] >> np.uint64(GUESS_BITS)
        start = np.where(two, 0, np.where(one, two_ends, one_ends))
        end = np.where(two, two_ends, np.where(one, one_ends, np.uint64(1 << GUESS_BITS)))
        ranges.low[:n] += unit * start
        ranges.width[:n] = unit * (end - start)
        rows = np.flatnonzero(~(two | one))
        at, unit = now[rows], ranges.width[rows] >> np.uint64(SHARE_BITS)
        ranges.low[rows] += unit * starts[at]
        ranges.width[rows] = unit * sizes[at]
        rows, found = ranges.settled(n)
        words[rows, used[rows]] = found
        used[rows] += 1
        followers.learn(now)
    words[np.arange(blocks), used] = ranges.low + (FULL - ONE) >> WORD  # within the range, with zeros behind it
    return [row[:n + 1].copy() for row, n in zip(words, used)]


def decode(words: list[np.ndarray], ids: int, shares: Shares, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ``ids`` ids that :func:`encode` gave ``words`` for."""
    blocks, steps = _steps(ids, block_ids)
    table = np.zeros((min(ids, block_ids), blocks), np.uint32)
    starts, sizes = shares.starts, shares.ends - shares.starts
    owners = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes.astype(np.int64))  # of each part of a range
    followers, ranges = Followers(blocks), Ranges(blocks)
    code, used = np.zeros((blocks, max(map(len, words), default=0) + 2), np.uint32), np.full(blocks, 2)
    for row, own in zip(code, words):
        row[:len(own)] = own
    here = code[:, 0].astype(np.uint64) << WORD | code[:, 1]
    for now, n in zip(table, steps):
        guesses, two_ends, one_ends = followers.guess(n)
        unit, offset = ranges.width[:n] >> np.uint64(GUESS_BITS), here[:n] - ranges.low[:n]
        two, other = offset < unit * two_ends, offset >= unit * one_ends
        start = np.where(two, 0, np.where(other, one_ends, two_ends))
        end = np.where(two, two_ends, np.where(other, np.uint64(1 << GUESS_BITS), one_ends))
        ranges.low[:n] += unit * start
        ranges.width[:n] = unit * (end - start)
        now[:n] = np.where(two, guesses[0], guesses[1])
        rows = np.flatnonzero(other)
        unit = ranges.width[rows] >> np.uint64(SHARE_BITS)
        at = owners.take(((here[rows] - ranges.low[rows]) // unit).view(np.int64), mode="clip")  # clipped only if damaged
        ranges.low[rows] += unit * starts[at]
        ranges.width[rows] = unit * sizes[at]
        now[rows] = shares.ids[at]
        rows, _ = ranges.settled(n)
        here[rows] = here[rows] << WORD | code[rows, np.minimum(used[rows], code.shape[1] - 1)]
        used[rows] += 1
        followers.learn(now[:n])
    return np.ascontiguousarray(table.T).reshape(-1)[:ids]
