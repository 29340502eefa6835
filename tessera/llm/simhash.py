"""Near duplicates by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints with at most three differing bits have a 32-bit half
in which at most one differs. Each fingerprint is therefore indexed under
every variant of either half with one bit left out: such a pair meets under an
equal variant, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.components import connected_components
from tessera.llm.text import small_batches, text_digest, text_of, without, written

SHINGLE_WORDS = 3
MAX_BITS = 3  # two halves, one of which then differs in at most one bit
HASH_SEED = 42
DIRECT = 1024  # up to so many fingerprints are compared with each other at once
BLOCK = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half their hashes."""
    import xxhash

    tokens = text.encode().lower().split()  # of bytes, both know ASCII only
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        ones += np.unpackbits(hashes[start:start + BLOCK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit number) and ``digest`` of every whole text; null counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), batch.column(2)], names=["doc_id", "fingerprint", "digest"])

    return docs.select(qcol(key).cast("long"), text_of(text), text_digest(text)) \
        .mapInArrow(hashed, "doc_id bigint, fingerprint bigint, digest string")


def linked_groups(values: np.ndarray, low: int = 0, width: int = 64, max_bits: int = MAX_BITS) -> list[np.ndarray]:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits, enough to connect all of them.

    ``values`` may differ anywhere in the ``width`` bits from ``low`` on. Few
    values are compared directly. More are dealt out by variants of either
    half of those bits, so a dense cluster never costs the square of its size.
    Returns arrays of two columns of places in ``values``.
    """
    if len(values) <= DIRECT or width < 4:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
        return [_forest(near)]
    half, found = width // 2, []
    for start, other in ((low, low + half), (low + half, low)):
        mask = np.uint64(((1 << half) - 1) << start)
        for bit in range(start, start + half):
            variant = values & mask & ~np.uint64(1 << bit)
            order = np.argsort(variant, kind="stable")
            edges = np.flatnonzero(np.diff(variant[order])) + 1
            for group in np.split(order, edges):
                if len(group) > 1:
                    found += [group[pairs] for pairs in linked_groups(values[group], other, half, max_bits)]
    return found


def _forest(near: np.ndarray) -> np.ndarray:
    """A tree of links for each component of a small table of who is near whom."""
    waiting, links = set(range(len(near))), []
    while waiting:
        reached = [waiting.pop()]
        for node in reached:
            new = [other for other in np.flatnonzero(near[node]).tolist() if other in waiting]
            waiting.difference_update(new)
            reached += new
            links += [(node, other) for other in new]
    return np.array(links, np.int64).reshape(-1, 2)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between rows of distinct fingerprints, enough to connect all within ``max_bits`` bits.

    ``prints`` has ``node`` and ``fingerprint``, each fingerprint once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("with two halves, at most three bits may differ")
    halves = F.array(*[F.struct(F.lit(64 * half + bit).alias("kind"), (F.col("fingerprint").bitwiseAND(F.lit(mask & ~(1 << bit + 32 * half) if half == 0 else _signed(mask & ~(1 << bit + 32 * half))))).alias("left"))
                       for half, mask in enumerate((0xFFFFFFFF, 0xFFFFFFFF00000000)) for bit in range(32)])
    variants = prints.select("node", "fingerprint", F.explode(halves).alias("v")) \
        .select("node", "fingerprint", F.xxhash64("v.kind", "v.left").alias("variant"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            edge = int(np.searchsorted(rest[0], rest[0, -1])) if rest.shape[1] else 0  # the last variant may go on
            if edge:
                yield _links_of(rest[:, :edge], max_bits)
                rest = rest[:, edge:]
        yield _links_of(rest, max_bits)

    dealt = variants.select("variant", "node", "fingerprint").repartition("variant").sortWithinPartitions("variant")
    return dealt.mapInArrow(compared, "a bigint, b bigint")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _links_of(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """The links in rows of (variant, node, fingerprint), sorted by variant."""
    variants, nodes, prints = rows[0], rows[1], rows[2].view(np.uint64) if rows[2].flags.c_contiguous else np.ascontiguousarray(rows[2]).view(np.uint64)
    starts = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]]) if len(variants) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(variants)])
    first = starts[sizes == 2]
    first = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= max_bits]
    found = [np.stack([first, first + 1], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        found += [pairs + start for pairs in linked_groups(prints[start:start + size], max_bits=max_bits)]
    pairs = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], names=["a", "b"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint of every row and the smallest key that it reaches over links of at most ``max_bits`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``. Texts are lower-cased (A to Z) and split at white space;
    a text of fewer than ``words`` words is one shingle. Null and empty texts
    have the fingerprint zero and are linked like any other. Rows whose key is
    null are linked too, but name a component only if it has no key at all;
    other columns are ignored.
    """
    return _classes(docs, key, text, words, max_bits) \
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _classes(docs: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """The rows of :func:`fingerprints` with their ``component_id`` and ``root``, the smallest fingerprint of the component."""
    spark = docs.sparkSession
    prints = written(spark, fingerprints(docs, key, text, words), "fingerprints")
    # Fingerprints are the nodes: keys may stand for several texts.
    distinct = written(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    components = connected_components(near_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    linked = components.join(distinct, F.col("node") == F.col("fingerprint")).groupBy("component").agg(F.min("least").alias("named"))
    linked = written(spark, components.join(linked, "component").select("node", "component", "named"), "components")
    alone = F.col("node").isNull()
    classes = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("root"), F.when(alone, F.col("least")).otherwise(F.col("named")).alias("component_id"))
    return prints.join(classes, "fingerprint")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest key; all columns stay.

    Null keys come last, and rows of one key are told apart by their texts. Rows with an equal key and text merge.
    """
    found = written(docs.sparkSession, _classes(docs, key, text, words, max_bits), "near_duplicates")
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")
    groups = found.groupBy("root").agg(F.min(row).alias("stays"), F.max(row).alias("other")).filter("stays <> other").select("root", "stays")
    dropped = found.select("root", "doc_id", "digest", row.alias("row")).join(groups, "root") \
        .filter("NOT row <=> stays").select("doc_id", "digest")
    left = without(docs, written(docs.sparkSession, dropped, "near_copies"), key, text)
    repeated = found.groupBy("doc_id", "digest").count().filter("count > 1").limit(1).count()
    return left.withColumn("__digest", text_digest(text)).dropDuplicates([key, "__digest"]).drop("__digest") if repeated else left
