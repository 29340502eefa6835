"""Exact duplicates through an extendible-hash index in the shared folder.

The address of a text is a 64-bit hash of it, and its leading bits lead to a
bucket. A directory of buckets doubles while one of them holds more addresses
than it may, which splits the full buckets and leaves the others. An address
that one row alone has proves that its text has no copy. The texts of all other
addresses go to their bucket, where they are compared byte by byte; different
texts with one address are chained there.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import WHITE_SPACE, text_of, written
from tessera.operators.features import sized_join

BUCKET_ADDRESSES = 50_000
SPLITS = 6  # a bucket with up to 64 times its fair share of addresses can still be split


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(text_of(text), WHITE_SPACE, " ")


def directory(addresses: DataFrame, bucket_addresses: int = BUCKET_ADDRESSES) -> tuple[DataFrame, int]:
    """``slot`` and its ``bucket``, and the number of leading address bits that make a slot.

    ``addresses`` holds each ``address`` once. Buckets are numbered like a
    binary tree: the halves of bucket ``b`` are ``2b`` and ``2b + 1``. The
    first directory has as many buckets as would do if all were full; each
    doubling then splits those that hold too much. Slots without an address
    are left out.
    """
    first = max(0, math.floor(math.log2(max(1, addresses.count() / bucket_addresses))))
    bits = first + SPLITS
    slots = addresses.groupBy(F.shiftrightunsigned("address", 64 - bits).alias("slot")).agg(F.count("*").alias("held")) \
        .withColumn("bucket", F.shiftright("slot", SPLITS) + F.lit(1 << first))
    for left in reversed(range(SPLITS)):
        full = F.sum("held").over(Window.partitionBy("bucket")) > bucket_addresses
        # A bucket that was spared once is not full later, so a full one is always as deep as the directory.
        half = F.shiftright("slot", left).bitwiseAND(F.lit(1))
        slots = slots.withColumn("full", full).withColumn("bucket", F.when(F.col("full"), F.col("bucket") * 2 + half).otherwise(F.col("bucket")))
    return slots.select("slot", "bucket"), bits


def build_index(docs: DataFrame, stamped: DataFrame, text: str = "text", bucket_addresses: int = BUCKET_ADDRESSES,
                address: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The chains of all addresses that several rows have, written to the shared folder bucket by bucket.

    ``stamped`` has the ``address`` of each row of ``docs``. One row per distinct
    text: ``bucket``, ``address``, ``chain`` (its place among the texts of the
    address), ``text_sha256``, ``keep_id`` (smallest key) and ``group_size``.
    Copies collapse in the tasks that read them, so a text that a third of all
    rows share reaches its bucket once per task.
    """
    spark = docs.sparkSession
    held = written(spark, stamped.groupBy("address").agg(F.count("*").alias("n")), "exact_addresses")
    slots, bits = directory(held, bucket_addresses)
    slots = written(spark, slots, "exact_directory")
    shared = held.filter("n > 1").withColumn("slot", F.shiftrightunsigned("address", 64 - bits))
    shared = written(spark, sized_join(shared, slots.withColumnRenamed("slot", "at"), F.col("slot") == F.col("at"), "inner").select("address", "bucket"), "exact_shared")
    texts = docs.select("key", normalised(text).alias("bytes")).withColumn("of", address(F.col("bytes")))
    compared = sized_join(texts, shared, F.col("of") == F.col("address"), "inner") \
        .groupBy("bucket", "address", "bytes").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size")) \
        .select("bucket", "address", F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size")
    chain = Window.partitionBy("bucket", "address").orderBy("keep_id", "text_sha256")
    return written(spark, compared.repartition("bucket").withColumn("chain", F.row_number().over(chain)), "exact_index")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_addresses: int = BUCKET_ADDRESSES,
                     address: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row: the row that stays of those with an equal text, how many they are, and the text's digest.

    Texts are equal when their bytes are, with each run of white space read as
    one space; null counts as empty. One row per input row: ``doc_id``,
    ``keep_id`` (smallest key of the group; null only if all its keys are),
    ``group_size``, ``kept`` and ``text_sha256``. Repeated rows count each and
    are all ``kept`` if their key is the smallest. Other columns are ignored.
    ``address`` gives the 64-bit address of a normalised text.
    """
    rows = docs.select(qcol(key).alias("key"), text_of(text).alias("text"))
    stamped = rows.select(F.col("key").alias("doc_id"), normalised().alias("bytes")) \
        .select("doc_id", address(F.col("bytes")).alias("address"), F.sha2("bytes", 256).alias("text_sha256"))
    stamped = written(docs.sparkSession, stamped, "exact_stamped")
    chains = build_index(rows, stamped, "text", bucket_addresses, address) \
        .select(F.col("address").alias("led"), F.col("text_sha256").alias("entry"), "keep_id", "group_size")
    # Rows whose address leads to no chain have no copy.
    found = sized_join(stamped, chains, (F.col("address") == F.col("led")) & (F.col("text_sha256") == F.col("entry")))
    keep = F.when(F.col("led").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the exact copies of another row; all columns stay. Rows with an equal key and text merge."""
    found = written(docs.sparkSession, exact_duplicates(docs, key, text), "exact_duplicates")
    # Keys may be null or stand for several texts, so a row is told by its key and text together.
    marked = docs.withColumn("__text", F.sha2(normalised(text), 256))
    copies = found.filter("NOT kept").select(F.col("doc_id").alias("__dropped"), F.col("text_sha256").alias("__copy"))
    left = sized_join(marked, copies, marked[key].eqNullSafe(copies["__dropped"]) & (marked["__text"] == copies["__copy"]), "left_anti")
    repeated = found.filter("kept").groupBy("doc_id", "text_sha256").count().filter("count > 1").limit(1).count()
    return (left.dropDuplicates([key, "__text"]) if repeated else left).drop("__text")
