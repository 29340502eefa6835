"""Conversations as training text, with a loss flag for each stretch.

A template declares how a turn is marked, which roles may follow which, and
whose text is learned. A finite-state machine reads the roles turn by turn; the
turns come out as segments, each wholly inside or outside the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol


@dataclass(frozen=True)
class Template:
    """How conversations are written. ``{role}`` stands for a turn's role in ``opening``.

    ``controls`` are the strings that no text may hold as they stand: the
    template's own marks and those of common tokenizers. ``follows`` lists for
    each state the roles that may come next; a state is the last role, and
    ``start`` before the first.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: frozenset[str] = frozenset({"assistant"})

    def _broken(self, least: int) -> re.Pattern:
        """The control strings with at least so many backslashes after their first character."""
        marks = sorted(self.controls, key=len, reverse=True)
        return re.compile("|".join(rf"(?<={re.escape(m[0])})\\{{{least},}}(?={re.escape(m[1:])})" for m in marks))

    def escape(self, text: str) -> str:
        """The text with a backslash more inside each control string; all else stays."""
        return self._broken(0).sub(lambda m: m.group() + "\\", text)

    def unescape(self, text: str) -> str:
        return self._broken(1).sub(lambda m: m.group()[1:], text)

    def segments(self, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, bool]]:
        """The text and loss flag of each segment: a turn's opening, its text, its closing."""
        for role, text in turns:
            name = role.replace("\\", "\\\\").replace("\n", "\\n")
            yield self.opening.format(role=self.escape(name)), False
            yield self.escape(text), role in self.learned
            yield self.closing, False

    def fault(self, state: str, role: str) -> bool:
        """Whether ``role`` may not come next."""
        return role not in self.follows.get(state, ())

    def read(self, segments: Iterable[str]) -> Iterator[tuple[str, str]]:
        """The turns written in ``segments``, which may be cut anywhere between control strings."""
        before, after = self.opening.split("{role}")
        rest = ""
        for segment in segments:
            rest += segment
            if segment.endswith(self.closing):
                head, _, text = rest[len(before):-len(self.closing)].partition(after)
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(head))
                yield role, self.unescape(text)
                rest = ""


SEGMENT_SCHEMA = "turn_index bigint, segment int, text string, loss boolean, fault boolean"


def format_conversations(turns: DataFrame, template: Template | None = None, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The segments of every conversation, in order.

    One row per segment: ``conv_id``, ``turn_index`` (from 0), ``segment`` (0
    opening, 1 text, 2 closing), ``text``, ``loss`` and ``fault``, which marks a
    turn whose role may not follow the one before. The rows of a conversation
    lie together and in order. Null roles and texts count as empty; equal turn
    numbers are ordered by role and text and repeated rows are repeated turns.
    Conversations stream through a task turn by turn, however long they are.
    """
    template = template or Template()
    key_type = turns.schema[key].dataType.simpleString()
    rows = turns.select(qcol(key).alias("conv_id"), qcol(turn).alias("turn"), F.coalesce(qcol(role), F.lit("")).alias("role"),
                        F.coalesce(qcol(text), F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index, state = object(), 0, "start"
        for batch in batches:
            out = []
            for conv, _, who, what in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != last:
                    last, index, state = conv, 0, "start"
                fault = template.fault(state, who)
                out += [(conv, index, i, piece, loss, fault) for i, (piece, loss) in enumerate(template.segments([(who, what)]))]
                index, state = index + 1, who
            types = (batch.column(0).type, pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types)],
                                             names=["conv_id", "turn_index", "segment", "text", "loss", "fault"])

    return ordered.mapInArrow(write, f"conv_id {key_type}, {SEGMENT_SCHEMA}")


def digest_segments(segments: DataFrame, template: Template | None = None) -> DataFrame:
    """What the formatted text of each conversation says, read back from its segments.

    ``segments`` must come in order, as :func:`format_conversations` gives
    them. One row per conversation: its turns and their digest, the characters
    and digest of the learned text, the formatted length, and whether the roles
    took turns as the template asks and ended where it may end.
    """
    template = template or Template()
    key_type = segments.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        done: list[dict] = []
        now: dict | None = None

        def close() -> None:
            done.append({"conv_id": now["conv_id"], "n_turns": now["n"], "turns_sha256": now["all"].hexdigest(), "loss_chars": now["chars"],
                         "loss_sha256": now["loss"].hexdigest(), "formatted_chars": now["long"], "valid": not now["fault"] and now["role"] in template.ends})

        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("conv_id", "text", "loss", "fault")))
            for conv, part in groupby(rows, key=lambda row: row[0]):
                if now is None or now["conv_id"] != conv:
                    if now is not None:
                        close()
                    now = {"conv_id": conv, "n": 0, "all": sha256(), "loss": sha256(), "chars": 0, "long": 0, "fault": False, "role": "", "rest": []}
                for _, text, loss, fault in part:
                    now["long"] += len(text)
                    now["fault"] |= fault
                    now["rest"].append(text)
                    if loss:
                        plain = template.unescape(text)
                        now["chars"] += len(plain)
                        now["loss"].update(plain.encode())
                    if text == template.closing:
                        for role, said in template.read(["".join(now["rest"])]):
                            now["all"].update(f"{role}\n{said}\n".encode())
                            now["n"], now["role"] = now["n"] + 1, role
                        now["rest"] = []
            yield pa.RecordBatch.from_pylist(done, schema(batch))
            done.clear()
            last = batch
        if now is not None:
            close()
            yield pa.RecordBatch.from_pylist(done, schema(last))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                          ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())])

    return segments.mapInArrow(read, f"conv_id {key_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                     "formatted_chars bigint, valid boolean")
