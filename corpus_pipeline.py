"""Clean a corpus and pack it for training, stage by stage.

Toxic documents, exact copies, near copies and documents that hold benchmark
passages go, in this order; what is left is packed into sequences. Each stage
is written as Parquet to the shared folder and read again by the next, so a run
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, exact, jobs, packing, simhash, toxicity
from tessera.llm.text import text_of, tokenizer_path, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model learned from all labels takes for clean."""
    model = toxicity.fit(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(model.score(text_of()) < F.lit(0.5))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of the benchmark."""
    return decontaminate.without_passages(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack(docs, tokenizer_path(jobs.BYTE_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
