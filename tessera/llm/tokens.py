"""Token counts of texts of any length.

A huge document is encoded in overlapping chunks. Two neighbouring chunks are
spliced where both have a token boundary between two characters that stand
side by side in no piece of the vocabulary: no merge can cross such a place,
so the tokens on either side are those of the whole text. If an overlap has
no such place, it is widened until it has one or the text ends.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.functions import qcol
from tessera.llm.text import small_batches, text_of

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128


class PieceCounter:
    """Counts the tokens that a sentencepiece model gives for a text."""

    def __init__(self, model_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        import sentencepiece

        if not 0 < overlap < chunk:
            raise ValueError("an overlap must be shorter than a chunk")
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def count(self, texts: list[str]) -> list[int]:
        short = [text for text in texts if len(text) <= self.chunk]
        counts = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(text) <= self.chunk else self.count_spliced(text) for text in texts]

    def count_spliced(self, text: str) -> int:
        """The count for the whole text, from overlapping chunks. Places are counted in bytes, as the model does."""
        raw = text.encode()
        total, kept_from, end = 0, 0, _character_start(raw, self.chunk)
        left = Chunk(self.model, raw, 0, end)
        while end < len(raw):
            # A chunk starts a character early: the model puts a space before it, which can't reach past kept_from.
            first = _character_start(raw, kept_from - 1) if kept_from else 0
            # While no boundary is proven, chunks double, so that an unbroken text isn't encoded over and over.
            next_end, overlap, at = _character_start(raw, end + max(self.chunk, end - kept_from)), self.overlap, None
            while at is None:
                begin = max(first, _character_start(raw, end - overlap))
                right = Chunk(self.model, raw, begin, next_end)
                at = self._common(raw, left, right)
                if begin == first:
                    break
                overlap *= 16
            if at is not None:
                total += left.before(at) - left.before(kept_from)
                kept_from = at
            left, end = right, next_end
        return total + len(left.pieces) - left.before(kept_from)

    def _common(self, raw: bytes, left: Chunk, right: Chunk) -> int | None:
        """The first proven boundary that both chunks have inside their overlap."""
        both = left.starts(right.begin + 1, left.end) & right.starts(right.begin + 1, left.end)
        return min((at for at in both if _pair(raw, at) not in self.joined), default=None)


class Chunk:
    """The tokens of raw[begin:end], with the place in ``raw`` where each starts."""

    def __init__(self, model, raw: bytes, begin: int, end: int):
        self.begin, self.end = begin, end
        self.pieces = model.encode(raw[begin:end].decode(), return_type="proto").pieces

    def before(self, at: int) -> int:
        """How many tokens start before ``at``."""
        return bisect_left(self.pieces, at - self.begin, key=lambda piece: piece.begin)

    def starts(self, low: int, high: int) -> set[int]:
        return {self.begin + self.pieces[i].begin for i in range(self.before(low), self.before(high))}


def _character_start(raw: bytes, at: int) -> int:
    """``at``, or the start of the character that it lies in."""
    if at >= len(raw):
        return len(raw)
    while at > 0 and raw[at] & 0xC0 == 0x80:
        at -= 1
    return max(at, 0)


def _pair(raw: bytes, at: int) -> str:
    """The characters on either side of ``at``."""
    last = _character_start(raw, at - 1)
    return raw[last:at].decode() + raw[at:at + 4].decode(errors="ignore")[:1]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, key: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    One row per input row: the key, ``n_bytes``, ``n_tokens`` and
    ``over_limit``. A null text counts as empty, with no tokens; repeated rows
    are counted each; other columns are ignored. Begin and end tokens aren't
    added, and special strings inside a text are ordinary text. The model file
    must have the same path on every worker.
    """
    rows = docs.select(qcol(key).alias("__key"), text_of(text).alias("__text"))
    key_type = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_path, chunk, overlap)
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            n_tokens = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(n_tokens, pa.int64()), pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=["__key", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(count, f"__key {key_type}, n_bytes bigint, n_tokens bigint, over_limit boolean") \
        .withColumnRenamed("__key", key)
