"""Token id files: exact round trips, order, and damage. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import idfiles, rangecoder
from tessera.llm.packing import ByteEncoder
from tessera.llm.text import tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")


def test_coded_ids_are_read_back():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 99, 100, 101, 2500):
        for greatest in (1, 2, 50_000, 1 << rangecoder.ID_BITS):
            ids = rng.integers(0, greatest, n).astype(np.uint32)
            shares = rangecoder.Shares.of(ids)
            assert (rangecoder.decode(rangecoder.encode(ids, shares, 100), n, shares, 100) == ids).all()


def test_what_repeats_is_coded_in_fewer_bits():
    rng = np.random.default_rng(6)
    ids = np.tile(rng.integers(0, 1000, 50), 40).astype(np.uint32)
    assert sum(map(len, rangecoder.encode(ids, rangecoder.Shares.of(ids), 2000))) * 32 < 2 * len(ids)  # their shares alone take over 5 bits an id


def test_damage_is_noticed():
    raw = idfiles.packed_group(pa.array([1, 2]), [np.arange(300), np.arange(50)])
    keys, starts, ids = idfiles.unpacked_group(raw)
    assert keys.to_pylist() == [1, 2] and starts.tolist() == [0, 300] and ids.tolist() == [*range(300), *range(50)]
    for at in (0, 10, 60, len(raw) - 9):
        with pytest.raises(ValueError):
            idfiles.unpacked_group(raw[:at] + bytes([raw[at] ^ 255]) + raw[at + 1:])


def test_files_hold_all_documents_in_order(spark):
    rng = random.Random(7)
    words = "river stone cloud <|endoftext|> é 中 \n\n 1234".split(" ")
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in rng.sample(range(-500, 500), 300)]
    texts += [(600, None), (601, ""), (602, "b"), (602, "a"), (602, "a"), (None, "no key"), (603, "x" + " " * 700_000 + "y")]
    rows = spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, file string, start int")
    got = idfiles.read_ids(idfiles.write_ids(rows, PATH, group_ids=1000)).collect()
    tokenizer, start, want = Tokenizer.from_file(PATH), 0, []
    for key, text in sorted(texts, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((key, start, ids))
        start += len(ids)
    assert [(row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in sorted(got, key=lambda row: row.start)] == want
    assert idfiles.read_ids(idfiles.write_ids(rows.filter("false"), PATH)).count() == 0


def test_long_white_space_gets_the_ids_of_the_file():
    encoder, tokenizer = ByteEncoder(PATH), Tokenizer.from_file(PATH)
    for text in ("a" + " " * 600_000 + "b  c", "\n \t" * 250_000, " " * 600_000 + "<|endoftext|>　" + " " * 2000 + "é"):
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
