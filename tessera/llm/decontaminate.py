"""Benchmark passages inside training texts, found by spaced seeds.

A seed is a fixed mask over a run of words: the words that it selects are
hashed, the others are ignored, so a hit survives a replaced word at any
ignored place. Hashes of the training texts are joined to those of the
benchmark; around each hit the two texts are then compared word by word. An
item shorter than the masks has one seed, of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import WHITE_SPACE, small_batches, text_digest, text_of, without, written

# Selected places in a run of nine words; no single replaced word spoils all runs that hold it.
MASKS = ("110110101", "101011011", "111001110")
MIN_WORDS = 13  # shorter agreements are common phrases
MIN_ITEM_WORDS = 5  # items of fewer words are common phrases themselves
MIN_SHARE = 0.8
CONTEXT = 32  # words kept on either side of a hit for the comparison
FILTER_BITS = 22
WORD_SEED, MIX = 11, np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in lower case (A to Z)."""
    import xxhash

    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(WORD_SEED)), np.uint64, len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """For each full run of words: a hash of those that ``mask`` selects."""
    count = max(0, len(words) - len(mask) + 1)
    found = np.full(count, int(mask, 2), np.uint64)
    for place, selected in enumerate(mask):
        if selected == "1":
            found = (found ^ words[place:place + count]) * MIX
            found ^= found >> np.uint64(29)
    return found


def whole_mask(words: int) -> str:
    """The mask of an item that is shorter than the others' masks: it selects every word."""
    return "1" * words


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each seed in the filter, from bits that don't overlap."""
    size = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & size).astype(np.int64), (seeds >> np.uint64(FILTER_BITS) & size).astype(np.int64)


def longest_overlap(left: np.ndarray, right: np.ndarray, min_words: int, min_share: float) -> tuple[int, int]:
    """Words and equal words of the longest stretch in which two aligned runs agree often enough, else zeros.

    A stretch begins and ends with equal words. A right side shorter than
    ``min_words`` must be covered whole.
    """
    equal = np.r_[0, np.cumsum(left == right)]
    for size in range(len(left), min_words - 1, -1):
        same = equal[size:] - equal[:-size]
        ends = (np.diff(equal)[:len(same)] > 0) & (np.diff(equal)[size - 1:] > 0)
        good = np.flatnonzero(ends & (same >= min_share * size))
        if len(good):
            return size, int(same[good].max())
    return 0, 0


def _seeds_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, seeds, places, words = [], [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            hashed = word_hashes(text)
            for mask in MASKS if len(hashed) >= len(MASKS[0]) else [whole_mask(len(hashed))] if len(hashed) >= MIN_ITEM_WORDS else ():
                found = seed_hashes(hashed, mask)
                keys += [key] * len(found)
                seeds.append(found)
                places.append(np.arange(len(found)))
        yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(np.concatenate([*seeds, np.empty(0, np.uint64)]).view(np.int64)),
                                          pa.array(np.concatenate([*places, np.empty(0, np.int64)]))], names=["item_id", "seed", "item_at"])


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", min_words: int = MIN_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the longest passage found.

    One row per ``doc_id`` and ``item_id``: ``n_words`` of the passage and the
    ``share`` of them that are equal in both texts. A passage has at least
    ``min_words`` words, or those of the whole item if it is shorter; items of
    five to eight words count only where every word is equal. Null and empty
    texts and items of fewer than five words give no row; repeated rows and
    items count once.
    """
    spark, item_type = docs.sparkSession, benchmark.schema[item_key].dataType.simpleString()
    items = benchmark.select(qcol(item_key).alias("item_id"), text_of(item_text).alias("item")).distinct()
    seeds = written(spark, items.mapInArrow(_seeds_of_items, f"item_id {item_type}, seed bigint, item_at bigint"), "benchmark_seeds")
    # A filter of fixed size spares most seeds of the documents the shuffle; the join stays exact however full it gets.
    low = (1 << FILTER_BITS) - 1
    slots = seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(F.lit(low)), F.shiftrightunsigned("seed", FILTER_BITS).bitwiseAND(F.lit(low)))).alias("slot"))
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[slots.distinct().toArrow().column(0).to_numpy()] = True
    shared = spark.sparkContext.broadcast(np.packbits(wanted))
    length = F.size(F.split(F.trim(F.regexp_replace("item", WHITE_SPACE, " ")), " "))
    short = items.select(length.alias("n")).filter(F.col("n").between(MIN_ITEM_WORDS, len(MASKS[0]) - 1)).distinct().collect()
    masks = [*MASKS, *(whole_mask(row.n) for row in short)]  # at most four more

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).view(bool)
        for batch in small_batches(batches):
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(value.as_py())
                hits = []
                for mask in masks:
                    found = seed_hashes(words, mask)
                    one, two = _slots(found)
                    at = np.flatnonzero(known[one])
                    at = at[known[two[at]]]
                    hits.append(np.stack([at, found[at].view(np.int64)]))
                hits = np.concatenate(hits, axis=1)
                hits = hits[:, np.argsort(hits[0], kind="stable")]
                for part in np.split(hits, np.flatnonzero(np.diff(hits[0]) > CONTEXT) + 1, axis=1) if hits.size else ():
                    start = max(0, int(part[0, 0]) - CONTEXT)
                    region = words[start:int(part[0, -1]) + len(MASKS[0]) + CONTEXT].view(np.int64)
                    rows.append((doc, start, region, part[1], part[0]))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column(0).type), pa.array(columns[1], pa.int64()),
                 *(pa.array(c, pa.list_(pa.int64())) for c in columns[2:])], names=["doc_id", "start", "words", "seeds", "places"])

    key_type = docs.schema[key].dataType.simpleString()
    found = written(spark, docs.select(qcol(key), text_of(text)).mapInArrow(
        regions, f"doc_id {key_type}, start bigint, words array<bigint>, seeds array<bigint>, places array<bigint>"), "seed_regions")
    hits = found.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "places")).alias("hit")) \
        .select("doc_id", "start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    pairs = hits.join(seeds, "seed").select("doc_id", "start", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, item_id, shift, words, item in zip(*(c.to_pylist() for c in batch.columns)):
                right, left = word_hashes(item), np.array(words, np.int64).view(np.uint64)
                begin, end = max(start, shift), min(start + len(left), shift + len(right))
                size, same = longest_overlap(left[begin - start:end - start], right[begin - shift:end - shift], min(min_words, len(right)), min_share)
                if size:
                    rows.append((doc, item_id, size, same))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (batch.column(0).type, batch.column(2).type, pa.int64(), pa.int64()))],
                                             names=["doc_id", "item_id", "n_words", "n_equal"])

    around = found.select(F.col("doc_id").alias("d"), F.col("start").alias("s"), "words")
    checked = pairs.join(around, pairs["doc_id"].eqNullSafe(around["d"]) & (pairs["start"] == around["s"])).join(items, "item_id") \
        .select("doc_id", "start", "item_id", "shift", "words", "item") \
        .mapInArrow(compare, f"doc_id {key_type}, item_id {item_type}, n_words bigint, n_equal bigint")
    best = F.max(F.struct("n_words", "n_equal")).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best) \
        .select("doc_id", "item_id", "best.n_words", (F.col("best.n_equal") / F.col("best.n_words")).alias("share"))


def without_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns stay. Rows of one key are told apart by their texts."""
    rows = docs.select(F.struct(qcol(key).alias("doc_id"), text_digest(text).alias("digest")).alias("row"), text_of(text).alias("text"))
    found = find_passages(rows, benchmark, "row").select("doc_id.*").distinct()
    return without(docs, written(docs.sparkSession, found, "contaminated"), key, text)
