"""Token ids of a corpus in compressed files, and back.

Documents are written in the order of their keys, each task's share to a file
of its own. A file is a sequence of groups, which can be read alone: a header,
the documents with their numbers of ids, the share of each id, the length and
check sum of each block, and the blocks that :mod:`tessera.llm.rangecoder` made
of the ids. The index tells where each group lies; only files of tasks that
Spark has taken as done are in it, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm import rangecoder
from tessera.llm.packing import ByteEncoder
from tessera.llm.text import small_batches, text_of, written
from tessera.sources import new_location

GROUP_IDS = 1 << 22  # after which a group ends with the document it is in
LEAST_BLOCK_IDS = 256  # of a small group, whose blocks are shorter so that enough of them advance together
HEADER = "<8sIQIIIII"  # mark, documents, ids, ids of a block, sizes of the three sections, check sum of all these
MARK = b"TOKENID1"
INDEX = "file string, offset bigint, size bigint, ids bigint"


def shared_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark knows as ``uri``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def packed_group(keys: pa.Array, ids: list[np.ndarray]) -> bytes:
    """The documents ``keys`` with their ``ids`` as one group of a file."""
    together = np.concatenate(ids).astype("<u4")
    block_ids = int(np.clip(len(together) // 2048, LEAST_BLOCK_IDS, rangecoder.BLOCK_IDS))
    shares = rangecoder.Shares.of(together)
    blocks = rangecoder.encode(together, shares, block_ids)
    sums = [zlib.crc32(together[i:i + block_ids].tobytes()) for i in range(0, len(together), block_ids)]
    sink = pa.BufferOutputStream()
    table = pa.record_batch([keys, pa.array(list(map(len, ids)), pa.int64())], names=["key", "ids"])
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_batch(table)
    sections = [zlib.compress(part) for part in (
        sink.getvalue(), shares.ids.astype("<u4").tobytes() + shares.ends.astype("<u4").tobytes(), np.array([list(map(len, blocks)), sums], "<u4").tobytes())]
    head = struct.pack(HEADER, MARK, len(keys), len(together), block_ids, *map(len, sections), 0)[:-4]
    check = zlib.crc32(b"".join([head, *sections]))
    return b"".join([head, struct.pack("<I", check), *sections, *(block.astype("<u4").tobytes() for block in blocks)])


def unpacked_group(raw: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The keys of a group, where each document's ids start, and all ids. Damage raises a ValueError."""
    mark, _, ids, block_ids, *sizes, check = struct.unpack_from(HEADER, raw)
    ends = struct.calcsize(HEADER) + np.cumsum([0, *sizes])
    if mark != MARK or zlib.crc32(raw[ends[0]:ends[-1]], zlib.crc32(raw[:ends[0] - 4])) != check:
        raise ValueError("not a group of token ids, or a damaged one")
    documents, shares, blocks = (zlib.decompress(raw[a:b]) for a, b in zip(ends, ends[1:]))
    documents = pa.ipc.open_stream(documents).read_all().combine_chunks()
    shares = rangecoder.Shares(*np.frombuffer(shares, "<u4").reshape(2, -1))
    shares.ends = shares.ends.astype(np.uint64)
    words, sums = np.frombuffer(blocks, "<u4").reshape(2, -1)
    coded = np.split(np.frombuffer(raw, "<u4", int(words.sum()), ends[-1]), np.cumsum(words)[:-1])
    found = rangecoder.decode(coded, ids, shares, block_ids).astype("<u4")
    for i, expected in enumerate(sums):
        if zlib.crc32(found[i * block_ids:(i + 1) * block_ids].tobytes()) != expected:
            raise ValueError(f"block {i} of a group of token ids is damaged")
    lengths = documents["ids"].to_numpy()
    return documents["key"].combine_chunks(), np.cumsum(lengths) - lengths, found


def write_ids(docs: DataFrame, tokenizer_path: str, end_id: int = 0, key: str = "doc_id", text: str = "text", folder: str | None = None,
              group_ids: int = GROUP_IDS) -> DataFrame:
    """Write the token ids of all ``docs``, each with ``end_id`` after it, in the order of their keys.

    Returns the index: ``file``, ``offset``, ``size``, ``ids`` and ``start``,
    the number of ids in all groups before. A null text counts as empty, which
    is its end alone. Null keys come first; repeated keys are ordered by their
    texts, and repeated rows are written each. Other columns are ignored.
    ``folder`` is a place in a store that all workers reach, by default a fresh
    one in the shared folder.
    """
    spark = docs.sparkSession
    folder = folder or new_location(spark, "token_ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, store, file, offset = ByteEncoder(tokenizer_path), None, "", 0
        keys, ids, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal store, file, offset, held
            if store is None:
                filesystem, path = shared_folder(folder)
                filesystem.create_dir(path, recursive=True)
                task = TaskContext.get()
                file = f"{task.partitionId():08d}-{task.taskAttemptId()}.ids"
                store = filesystem.open_output_stream(f"{path}/{file}", compression=None)
            raw = packed_group(pa.concat_arrays(keys), ids)
            store.write(raw)
            row = pa.RecordBatch.from_pylist([{"file": file, "offset": offset, "size": len(raw), "ids": held}])
            offset, held = offset + len(raw), 0
            keys.clear()
            ids.clear()
            return row

        for batch in small_batches(batches):
            first = 0
            for i, value in enumerate(batch.column(1)):
                ids.append(np.append(encoder.ids(value.as_py()), end_id).astype(np.uint32))
                held += len(ids[-1])
                if held >= group_ids:
                    keys.append(batch.column(0)[first:i + 1])
                    first = i + 1
                    yield flush()
            if first < batch.num_rows:
                keys.append(batch.column(0)[first:])
        if ids:
            yield flush()
        if store is not None:
            store.close()

    ordered = docs.select(qcol(key).alias("key"), text_of(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    index = written(spark, ordered.mapInArrow(write, INDEX), "token_ids_index")
    # Files are numbered in the order of the keys. Few rows: one for each file, then one for each group.
    files = index.groupBy("file").agg(F.sum("ids").alias("of_file"))
    files = files.withColumn("before", F.sum("of_file").over(Window.orderBy("file")) - F.col("of_file"))
    inside = F.sum("ids").over(Window.partitionBy("file").orderBy("offset")) - F.col("ids")
    return index.join(files.select("file", "before"), "file") \
        .select(F.concat(F.lit(folder + "/"), "file").alias("file"), "offset", "size", "ids", (F.col("before") + inside).alias("start"))


def read_ids(index: DataFrame, key_type: str = "bigint") -> DataFrame:
    """The documents of the groups in ``index``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` has four bytes for each id, the lowest first. Each task reads the groups it is given, one at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, path = shared_folder(row["file"])
                with filesystem.open_input_file(path) as file:
                    keys, starts, ids = unpacked_group(file.read_at(row["size"], row["offset"]))
                ends = np.r_[starts[1:], len(ids)]
                for at in range(0, len(keys), 512):
                    part = slice(at, at + 512)
                    yield pa.RecordBatch.from_arrays([keys[part], pa.array(row["start"] + starts[part], pa.int64()),
                                                      pa.array([ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])], pa.binary())],
                                                     names=["doc_id", "start", "ids"])

    groups = index.count()
    return index.repartition(max(1, groups)).mapInArrow(read, f"doc_id {key_type}, start bigint, ids binary")
