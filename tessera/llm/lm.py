"""Log-probability of texts under a model of words in sequence.

The chance of a word follows from the word before it: how often the training
texts have the pair, and for pairs that they seldom or never have, how often
they have the word. All pairs of all training texts are counted.

Words that no training text has are spelled by a model of bits. A word is coded letter by letter, each byte bit by bit. Several predictors,
each with the counts of a hashed context (the last one, two, three, four or six
bytes, or the whole word so far), guess the next bit. Logistic mixing combines
them with weights that a gate selects. The weights are those that make all words of the
training texts likeliest, each guessed from the others; a map then corrects the mixture where it has been wrong. Spelling
doesn't depend on where a word stands, so each distinct word is spelled once.

Texts are read in chunks. A chunk asks for the counts of its distinct words and
pairs, which are added up in buckets by hash. Chunks and buckets are of bounded
size; their number grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import small_batches, text_of, written_alone

ORDERS = (1, 2, 3, 4, 6, 64)  # bytes of context; the last is the whole word so far
TABLE_BITS = 19
CHUNK_TOKENS = 400_000  # of texts that are scored together; a longer text is a chunk of its own
BUCKET_TOKENS = 800_000  # whose pairs are added up together
KEY_BITS = 56  # of the hash that stands for a word or a pair
WORDS_HELD = 150_000  # distinct words that a task counts before it hands them on
LONGEST = 64  # bytes; longer words are priced in parts of so many
ROUNDS = 3  # in which the mixing weights learn, each from all words
STIFFNESS = 10.0  # that holds the weights back where there are few words
PRIOR_BITS = 200  # that the mixture counts for in the final map
TABLE_TASKS = 64  # that each count a whole table
PARTS = 8  # that each table is cut into when tables are added up
GATES, BUCKETS = 8 * 4, 33
HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Letters:
    """The letters that sorted words consist of. Those that neighbours begin with alike are there once."""

    first: np.ndarray  # the first word that has it
    span: np.ndarray  # and how many have it
    letter: np.ndarray
    place: np.ndarray  # how far into the word
    contexts: np.ndarray  # a hash of what stands before it, for each predictor


def letters_of(words: list[bytes]) -> Letters:
    """The letters of sorted words of at most LONGEST bytes, each word with a zero byte after it."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=0)) + 1
    table = np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)
    alike = np.zeros(len(words), np.int64)  # letters that a word shares with the one before
    if len(words) > 1:
        differ = table[1:] != table[:-1]
        alike[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), lengths[1:] + 1)
    found, before = [], np.zeros(len(words), np.uint64)
    for place in range(width):
        starts = np.flatnonzero(alike <= place)
        spans = np.diff(np.r_[starts, len(words)])
        there = lengths[starts] >= place
        rows, spans = starts[there], spans[there]
        contexts, mixed = np.empty((len(ORDERS), len(rows)), np.uint64), np.zeros(len(rows), np.uint64)
        for back in range(1, max(ORDERS[:-1]) + 1):
            if back <= place:
                mixed = (mixed + table[rows, place - back] + np.uint64(back << 8)) * HASH
                mixed ^= mixed >> np.uint64(31)
            if back in ORDERS:
                contexts[ORDERS.index(back)] = mixed + np.uint64(back)
        contexts[-1] = before[rows]
        found.append((rows, spans, table[rows, place], np.full(len(rows), place), contexts))
        before = (before + table[:, place] + np.uint64(1 << 40)) * HASH
        before ^= before >> np.uint64(29)
    return Letters(*(np.concatenate([part[i] for part in found], axis=-1) for i in range(5)))


def _opinions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log-odds that counts speak for, plain and by how much was seen."""
    seen, odds = zeros + ones, np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))
    return np.stack([odds, odds * (seen / (seen + 3))]).astype(np.float32)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class BitModel:
    """Counts of zeros and ones by context for each predictor, the mixing weights and the final map."""

    counts: np.ndarray  # predictor, row, bit
    weights: np.ndarray  # gate, input
    refined: np.ndarray  # bits of the letter so far, bucket

    @staticmethod
    def of(counts: np.ndarray) -> BitModel:
        edges = squash(np.linspace(-8, 8, BUCKETS)).astype(np.float32)
        return BitModel(counts, np.full((GATES, 2 * len(ORDERS)), 0.3 / len(ORDERS), np.float32), np.tile(edges, (256, 1)))

    @cached_property
    def opinions(self) -> np.ndarray:
        return _opinions(self.counts[..., 0], self.counts[..., 1])

    def mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        total = np.zeros(len(gate), np.float32)
        for i, column in enumerate(self.weights.T):
            total += inputs[i] * column[gate]
        return total

    def lessons(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How the log-probability of sorted words curves and rises with the weights of each gate, and, for each
        cell of the final map, how many bits fall into it and how many of them are ones.

        The counts hold these words already, so a word's own count is taken out first.
        """
        slopes = np.zeros((GATES, 2 * len(ORDERS), 2 * len(ORDERS) + 1))
        outcomes = np.zeros((2, self.refined.size))
        letters, rows = letters_of(words), np.arange(len(ORDERS))[:, None]
        starts = np.r_[np.searchsorted(letters.place, range(4)), len(letters.place)]  # letters come by place
        for position in range(8):
            node, bit, slots = _bits(letters, position)
            seen = np.maximum(self.counts[rows, slots] - np.stack([bit == 0, bit == 1], axis=-1), np.float32(0))
            inputs = _opinions(seen[..., 0], seen[..., 1]).reshape(2 * len(ORDERS), len(bit))
            mixed = self.mixed(inputs, position * 4 + np.minimum(letters.place, 3))
            p = squash(mixed)
            curve, rise = (letters.span * p * (1 - p)).astype(np.float32), (letters.span * (bit - p)).astype(np.float32)
            for gate, (start, end) in enumerate(zip(starts, starts[1:]), position * 4):
                x = inputs[:, start:end]
                slopes[gate] += np.c_[(x * curve[start:end]) @ x.T, x @ rise[start:end]]
            low, part = _bucket(mixed)
            cell = node * BUCKETS + low + (part > 0.5)
            outcomes += [np.bincount(cell, letters.span, self.refined.size), np.bincount(cell, letters.span * bit, self.refined.size)]
        return slopes, outcomes

    def climb(self, slopes: np.ndarray) -> np.ndarray:
        """One Newton step of the weights, which is returned; gates that few words pass stay close to where they were."""
        step = np.linalg.solve(slopes[..., :-1] + STIFFNESS * np.eye(slopes.shape[1]), slopes[..., -1:])[..., 0]
        self.weights = (self.weights + step).astype(np.float32)
        return step

    def refine(self, outcomes: np.ndarray) -> None:
        """Correct the mixture where it has been wrong, the more the oftener."""
        often, ones = outcomes.reshape(2, *self.refined.shape)
        self.refined = ((ones + PRIOR_BITS * self.refined) / (often + PRIOR_BITS)).astype(np.float32)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log-probability of each of some sorted words and its end."""
        if not words:
            return np.empty(0)
        letters = letters_of(words)
        price = np.zeros(len(letters.first))
        for position in range(8):
            node, bit, slots = _bits(letters, position)
            inputs = [kind[i][slots[i]] for kind in self.opinions for i in range(len(ORDERS))]
            mixed = self.mixed(inputs, position * 4 + np.minimum(letters.place, 3))
            low, part = _bucket(mixed)
            refined = self.refined[node, low] * (1 - part) + self.refined[node, low + 1] * part
            p = np.clip((squash(mixed) + refined) / 2, 1e-6, 1 - 1e-6)
            price += np.log10(np.where(bit == 1, p, 1 - p))
        change = np.bincount(letters.first, price, len(words) + 1) - np.bincount(letters.first + letters.span, price, len(words) + 1)
        return np.cumsum(change)[:-1]


def _bits(letters: Letters, position: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each letter: its bits before ``position`` after a one, the bit there, and each predictor's table row."""
    node = (letters.letter.astype(np.int64) >> 8 - position) + (1 << position)
    mixed = (letters.contexts + node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * HASH
    return node, letters.letter >> 7 - position & 1, (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _bucket(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.clip((mixed + 8) * (BUCKETS - 1) / 16, 0, BUCKETS - 1 - 1e-3)
    low = at.astype(np.int64)
    return low, at - low


def count_bits(words: list[bytes], counts: np.ndarray) -> None:
    """Add the bits of sorted words to the predictors' counts."""
    letters = letters_of(words)
    for position in range(8):
        _, bit, slots = _bits(letters, position)
        for i, rows in enumerate(slots):
            np.add.at(counts[i].reshape(-1), rows * 2 + bit, letters.span.astype(np.float32))


def _parts(word: str) -> list[bytes]:
    """A word's bytes, cut into stretches that the model can price."""
    raw = word.encode().replace(b"\0", b"\x01")  # a zero ends a word
    return [raw[i:i + LONGEST] for i in range(0, len(raw), LONGEST)] or [b""]


def _in_runs(batches: Iterator[pa.RecordBatch], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from small_batches([batch], size)


def train(vocabulary: DataFrame) -> BitModel:
    """A model of the words of ``vocabulary`` (``word``, sorted within its partitions), each counted once."""
    spark = vocabulary.sparkSession

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), 1 << TABLE_BITS, 2), np.float32)
        for batch in _in_runs(batches):
            count_bits(sorted(part for word in batch.column(0).to_pylist() for part in _parts(word)), counts)
        for i, table in enumerate(counts):
            for part, values in enumerate(np.split(table, PARTS)):
                if values.any():
                    yield pa.RecordBatch.from_arrays([pa.array([i * PARTS + part], pa.int32()), pa.array([_packed(values.ravel(), "<u4")], pa.binary())], names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << TABLE_BITS) // PARTS * 2, np.float32)
        for batch in batches:
            for value in batch.column("counts"):
                total += _unpacked(value.as_py(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    found = vocabulary.select("word").coalesce(TABLE_TASKS).mapInArrow(tables, schema).groupBy("part").applyInArrow(add, schema)
    counts = np.zeros((len(ORDERS) * PARTS, (1 << TABLE_BITS) // PARTS, 2), np.float32)
    for row in found.collect():  # tables of a fixed size
        counts[row["part"]] = np.frombuffer(row["counts"], np.float32).reshape(-1, 2)
    model = BitModel.of(counts.reshape(len(ORDERS), -1, 2))
    for _ in range(ROUNDS):
        model.climb(all_lessons(model, vocabulary)[0])
    model.refine(all_lessons(model, vocabulary)[1])
    return model


def all_lessons(model: BitModel, vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What ``lessons`` finds in all words together; of a fixed size."""
    told = vocabulary.sparkSession.sparkContext.broadcast((model.counts, model.weights, model.refined))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BitModel(*told.value)
        slopes, outcomes = known.lessons([])
        for batch in _in_runs(batches):
            found = known.lessons(sorted(part for word in batch.column(0).to_pylist() for part in _parts(word)))
            slopes, outcomes = slopes + found[0], outcomes + found[1]
        yield pa.RecordBatch.from_arrays([pa.array([slopes.tobytes()], pa.binary()), pa.array([outcomes.tobytes()], pa.binary())], names=["slopes", "outcomes"])

    slopes, outcomes = model.lessons([])
    for row in vocabulary.select("word").coalesce(TABLE_TASKS).mapInArrow(add, "slopes binary, outcomes binary").collect():
        slopes += np.frombuffer(row["slopes"]).reshape(slopes.shape)
        outcomes += np.frombuffer(row["outcomes"]).reshape(outcomes.shape)
    told.destroy()
    return slopes, outcomes


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of ``docs`` (``text``, ``held_out``) stands in the texts that aren't held out; '' is a text's end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in small_batches(batches):
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                words = text.as_py().encode().lower().split()  # of bytes, both know ASCII only
                if held_out:
                    for word in words:
                        counts.setdefault(word, 0)
                    counts.setdefault(b"", 0)
                else:
                    counts.update(words)
                    counts[b""] += 1
            if len(counts) > WORDS_HELD:
                yield flush()
        yield flush()

    return docs.select("text", "held_out").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_keys(words: list[bytes]) -> np.ndarray:
    """A number of KEY_BITS bits for each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - KEY_BITS)


END = word_keys([b""])[0]


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A number of KEY_BITS bits for each word with the one before; the first follows a text's end."""
    mixed = (np.r_[END, words[:-1]] * HASH) ^ words
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) * HASH >> np.uint64(64 - KEY_BITS)


def _packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers as all their first bytes, then all their second ones, and so on, compressed, after their length."""
    raw = np.ascontiguousarray(values, kind).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(raw: bytes, kind: str) -> np.ndarray:
    values = np.frombuffer(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(values.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


ASKED = "kind int, bucket int, chunk bigint, keys binary, counts binary, prices binary"
ANSWERED = "kind int, bucket int, chunk bigint, counts binary, prices binary, single bigint"


def _dealt(chunk: int, kind: int, buckets: int, keys: np.ndarray, counts: np.ndarray, prices: np.ndarray) -> pa.RecordBatch:
    """The keys in order, cut into buckets by their first bits. Words are of kind 0, pairs of kind 1."""
    order = np.argsort(keys, kind="stable")
    keys, counts, prices = keys[order], counts[order], prices[order] if len(prices) else prices
    bucket = ((keys >> np.uint64(KEY_BITS - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    rows = [(kind, int(bucket[start]), chunk, _packed(np.diff(keys[start:end], prepend=np.uint64(0)), "<u8"), _packed(counts[start:end], "<u8"),
             prices[start:end].astype("<f4").tobytes()) for start, end in zip(starts, [*starts[1:], len(keys)])]
    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["kind", "bucket", "chunk", "keys", "counts", "prices"])


def add_up(asked: pa.Table) -> pa.Table:
    """What all chunks together have of a bucket's keys, told to each chunk that asked, and how many keys are there once."""
    chunks = asked["chunk"].to_pylist()
    keys = [_unpacked(value, "<u8").cumsum(dtype=np.uint64) for value in asked["keys"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_unpacked(value, "<u8") for value in asked["counts"].to_pylist()])).astype(np.int64)
    kind, bucket, ends = asked["kind"][0].as_py(), asked["bucket"][0].as_py(), np.cumsum([len(one) for one in keys])
    prices = np.zeros(len(distinct), np.float32)
    for chunk, end, one, value in zip(chunks, ends, keys, asked["prices"].to_pylist()):
        if chunk < 0:
            prices[at[end - len(one):end]] = np.frombuffer(value, "<f4")
    rows = [(kind, bucket, -1, b"", b"", int((counts == 1).sum()) if kind else 0)]
    for chunk, end, one in zip(chunks, ends, keys):
        if chunk >= 0:
            own = at[end - len(one):end]
            rows.append((kind, bucket, chunk, _packed(counts[own], "<u8"), b"" if kind else prices[own].tobytes(), 0))
    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["kind", "bucket", "chunk", "counts", "prices", "single"])


def prior_strength(n: np.ndarray, words: np.ndarray, single: int) -> float:
    """How many sightings the word's own share counts for beside those of the pair.

    ``words`` words are there ``n`` times each. Left out of the counts, a pair
    that is there once would be new; the strength is the one that expects as many new pairs.
    """
    total = float(n @ words)
    wanted, low, high = total * (single + 1) / (total + 2), -6.0, 9.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if float((n * words) @ (10 ** middle / (n + 10 ** middle))) < wanted else (low, middle)
    return 10 ** low


def read_chunks(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``held_out``, ``text``) in order, many texts to a row."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, texts, found = TaskContext.get().partitionId() << 32, [], []

        def flush() -> pa.RecordBatch:
            words, at = np.unique(np.concatenate(found), return_inverse=True)
            ids, held_out, sizes = zip(*texts)
            columns = [pa.array([number], pa.int64()), pa.array([len(at)], pa.int64()), pa.array([list(ids)], pa.list_(key_type)), pa.array([list(held_out)]),
                       pa.array([list(sizes)], pa.list_(pa.int64())), pa.array([list(map(len, found))], pa.list_(pa.int64())),
                       pa.array([_packed(np.diff(words, prepend=np.uint64(0)), "<u8")], pa.binary()), pa.array([_packed(at, "<u4")], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["chunk", "tokens", "doc_ids", "held_out", "n_bytes", "lengths", "words", "places"])

        held = 0
        for batch in small_batches(batches):
            key_type = batch.column(0).type
            for doc, held_out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                raw = text.as_py().encode()
                words = raw.lower().split()  # of bytes, both know ASCII only
                words.append(b"")
                found.append(word_keys(words))
                texts.append((doc, held_out, len(raw)))
                held += len(words)
                if held >= CHUNK_TOKENS:
                    yield flush()
                    number, held = number + 1, 0
                    texts.clear()
                    found.clear()
        if found:
            yield flush()

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        read, f"chunk bigint, tokens bigint, doc_ids array<{key}>, held_out array<boolean>, n_bytes array<bigint>, lengths array<bigint>, words binary, places binary")


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log-probability of every whole text, learned from the rows that aren't ``held_out``.

    One row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the text's end), ``n_known`` (those seen in learning), ``train_tokens``,
    ``base_score`` (log10, each token by its smoothed share), ``score`` (log10,
    each token by what stands before it) and ``bits_per_byte``. Texts are lower-cased (A to Z) and split
    at white space. A null text counts as empty, which is its end alone;
    repeated rows count each; other columns are ignored.
    """
    spark, key_type = docs.sparkSession, docs.schema[key].dataType.simpleString()
    rows = docs.select(qcol(key).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_of(text).alias("text"))
    counted = written_alone(spark, count_words(rows), "word_counts")
    counted = written_alone(spark, counted.repartitionByRange("word").sortWithinPartitions("word"), "word_counts")
    known = counted.filter("n > 0")
    total, distinct, once = (v or 0 for v in known.agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long"))).first())
    new = (once + 1) / (total + 2)  # the chance that the next word is one never seen
    model = train(known)
    tables = spark.sparkContext.broadcast((model.opinions, model.weights, model.refined))

    chunks = written_alone(spark, read_chunks(rows), "text_chunks")
    buckets = 1 + (chunks.agg(F.sum("tokens")).first()[0] or 0) // BUCKET_TOKENS

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opinions, weights, refined = tables.value
        model = BitModel(np.empty(0), weights, refined)
        model.opinions = opinions
        held: list[tuple[np.ndarray, ...]] = []
        for batch in _in_runs(batches):
            words = batch.column(0).to_pylist()
            owners, parts = zip(*sorted(((i, part) for i, word in enumerate(words) for part in _parts(word)), key=lambda x: x[1]))
            bits = np.bincount(owners, model.log10(list(parts)), batch.num_rows)
            n = batch.column(1).to_numpy()
            share = (1 - new) * n / max(1, total)
            # The sum of both ways to come by a word; one that is far too improbable for a double is priced by bits alone.
            found = np.where(n > 0, np.log10(np.where(n > 0, share, 1) + new * 10.0 ** np.maximum(bits, -300)), np.log10(new) + bits)
            held.append((word_keys([word.encode() for word in words]), n, found))
            if sum(len(keys) for keys, *_ in held) > WORDS_HELD:
                yield _dealt(-1, 0, buckets, *map(np.concatenate, zip(*held)))
                held.clear()
        if held:
            yield _dealt(-1, 0, buckets, *map(np.concatenate, zip(*held)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            chunk = batch.to_pylist()[0]
            words, at = _unpacked(chunk["words"], "<u8").cumsum(dtype=np.uint64), _unpacked(chunk["places"], "<u4")
            yield _dealt(chunk["chunk"], 0, buckets, words, np.zeros(len(words)), np.empty(0))
            pairs, which = np.unique(pair_keys(words[at]), return_inverse=True)
            learned = np.repeat(~np.array(chunk["held_out"], bool), chunk["lengths"])
            yield _dealt(chunk["chunk"], 1, buckets, pairs, np.bincount(which, learned, len(pairs)), np.empty(0))

    asked = chunks.mapInArrow(ask, ASKED).union(counted.mapInArrow(price, ASKED))
    answers = written_alone(spark, asked.groupBy("kind", "bucket").applyInArrow(add_up, ANSWERED), "text_counts")
    single = answers.agg(F.sum("single")).first()[0] or 0
    often = np.array([tuple(row) for row in known.groupBy("n").count().collect()], float).reshape(-1, 2)
    prior = prior_strength(often[:, 0], often[:, 1], single)
    smoothed = np.log10(total + distinct + 1)
    key_arrow = chunks.select("doc_ids").limit(0).toArrow().schema.field(0).type.value_type

    def scored(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = chunk.to_pylist()[0], answers.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        of_kind = [answers.filter(pc.equal(answers["kind"], kind)) for kind in (0, 1)]
        counts, pair_counts = (np.concatenate([_unpacked(value, "<u8") for value in one["counts"].to_pylist()]).astype(float) for one in of_kind)
        prices = np.concatenate([np.frombuffer(value, "<f4") for value in of_kind[0]["prices"].to_pylist()]).astype(float)
        words, at = _unpacked(row["words"], "<u8").cumsum(dtype=np.uint64), _unpacked(row["places"], "<u4")
        pair = pair_counts[np.unique(pair_keys(words[at]), return_inverse=True)[1]]
        n, price = counts[at], prices[at]
        before = np.r_[counts[np.searchsorted(words, END)], n[:-1]]  # a text begins after the end of another
        seen = np.log10(np.where(pair > 0, pair, 1) + prior * 10.0 ** np.maximum(price, -300))
        score = np.where(pair > 0, seen, price + np.log10(prior)) - np.log10(before + prior)
        lengths = np.array(row["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        base, known, score = (np.add.reduceat(values, starts) for values in (np.log10(n + 1) - smoothed, (n > 0).astype(np.int64), score))
        return pa.table([pa.array(row["doc_ids"], key_arrow), pa.array(row["held_out"]), pa.array(lengths), pa.array(known),
                         pa.array(np.full(len(lengths), int(total))), pa.array(base), pa.array(score),
                         pa.array(-score / np.log10(2) / np.maximum(1, row["n_bytes"]))], names=[
                             "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    return chunks.groupBy("chunk").cogroup(answers.filter("chunk >= 0").groupBy("chunk")).applyInArrow(
        scored, f"doc_id {key_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double, bits_per_byte double")
