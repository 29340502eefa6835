"""Helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.operators.features import sized_join
from tessera.sources import materialize, new_location

WHITE_SPACE = r"[ \t-\r]+"  # the ASCII space and the characters 9 to 13
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(qcol(column).cast("string"), F.lit(""))


def remainder(column: str, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``; a null key counts as empty text."""
    return F.crc32(F.coalesce(qcol(column).cast("string"), F.lit("")).cast("binary")) % modulus


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh place in the shared folder and read back."""
    return materialize(spark, df, new_location(spark, name))


def written_alone(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """As ``written``, but Spark removes the files that it shuffled for this table at once, not when memory is next cleaned up."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return written(spark, df, name)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def text_digest(column: str = "text") -> Column:
    return F.sha2(text_of(column), 256)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key and text aren't in ``dropped`` (``doc_id``, ``digest``), with all their columns.

    Keys may be null or stand for several texts, so a row is told by both.
    ``dropped`` must be cheap to read twice: its size decides whether it is
    broadcast.
    """
    marked = docs.withColumn("__digest", text_digest(text))
    gone = dropped.select(F.col("doc_id").alias("__dropped"), F.col("digest").alias("__copy"))
    same = marked[key].eqNullSafe(gone["__dropped"]) & (marked["__digest"] == gone["__copy"])
    return sized_join(marked, gone, same, "left_anti").drop("__digest")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
