"""Keyed upserts of daily landing batches with a commit log.

The labelled records land in daily batches (UTC dates of ``ingested_at``). Each
day is summed up per id in a delta, and a commit record says how many rows the
day had and which table its delta lies in; a table is sorted by day, so a day is
read alone. A run compares the days of the source
with the records and merges only those that are new or have grown since, all from
one scan. A day that grows gets a new delta in place of the old one, so late rows
count and no day counts twice.

A stop at any point loses nothing: files without a record are never read, and the
next run takes up the days that have none. The keyed table is the fold of each
day's last delta.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import in_utc
from tessera.sources import new_location, read_table

COMMIT_SCHEMA = "run int, day date, n_rows bigint, delta string"
TARGET_SCHEMA = "id bigint, first_ingested_at timestamp, last_ingested_at timestamp, versions int, target string"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The last commit record of each day: (run, day, n_rows, delta)."""
    try:
        records = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
    except Exception as err:  # nothing committed yet
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise
    return records.groupBy("day").agg(F.max(F.struct("run", "n_rows", "delta")).alias("last")).select("last.run", "day", "last.n_rows", "last.delta")


def batch_summary(rows: DataFrame, *by: str) -> DataFrame:
    """Per id (and ``by``) within a set of batches: first and last version, distinct versions, winning label."""
    return rows.groupBy(*by, "id").agg(
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
        F.count_distinct("ingested_at").cast("int").alias("versions"),
        F.max_by("target", "ingested_at").alias("target"))


def fold(parts: list[DataFrame]) -> DataFrame:
    """Combine per-id summaries of disjoint sets of landing days into one row per id.

    Days are disjoint, so their distinct versions add up; the label of the
    greatest version wins. Map-side partial aggregation keeps the shuffle
    to one row per id and task.
    """
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    return rows.groupBy("id").agg(
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.sum("versions").cast("int").alias("versions"),
        F.max_by("target", "last_ingested_at").alias("target"))


def current_target(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table as of the last commit: one row per id."""
    runs: dict[str, list] = {}
    for row in commits(spark, root).collect():  # a row for each day
        runs.setdefault(row["delta"], []).append(row["day"])
    if not runs:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return fold([spark.read.parquet(path).filter(F.col("day").isin(days)).drop("day") for path, days in runs.items()])


def merge_batches(spark: SparkSession, source: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Merge the daily batches of ``source`` into the keyed table under ``root`` and return that table.

    ``stop_after`` ends the run after that many days (to stop and restart on
    purpose).
    """
    dated = source.withColumn("day", F.to_date(in_utc(F.col("ingested_at"))))
    done = {row["day"]: row for row in commits(spark, root).collect()}
    counts = {row["day"]: row["count"] for row in dated.groupBy("day").count().collect()}
    pending = sorted(day for day, count in counts.items() if day not in done or done[day]["n_rows"] != count)[:stop_after]
    if pending:
        run = max((row["run"] for row in done.values()), default=0) + 1
        delta = new_location(spark, "deltas", root)
        # The range reaches the scan as a filter; the days themselves decide.
        first, after = (F.lit(f"{day} 00:00:00 UTC").cast("timestamp") for day in (pending[0], pending[-1] + timedelta(days=1)))
        span = F.col("ingested_at").between(first, after)
        batch_summary(dated.filter(span & F.col("day").isin(pending)), "day").sort("day").write.parquet(delta)
        records = spark.createDataFrame([(run, day, counts[day], delta) for day in pending], COMMIT_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return current_target(spark, root)


def merge_enrollment_batches(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the labelled records into a keyed table by landing day. Passing an earlier ``work_dir`` resumes it."""
    root = work_dir or new_location(spark, "merge_enrollment_batches")
    source = read_table(spark, data_dir, "enrollments").select("id", "target", "ingested_at")
    return merge_batches(spark, source, root).select("id", "first_ingested_at", "last_ingested_at", "versions", "target")


# ---------------------------------------------------------------- equivalent SQL

MERGE_ENROLLMENT_BATCHES_SQL = """SELECT id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT ingested_at)::INTEGER AS versions, arg_max_null(target, ingested_at) AS target
FROM enrollments GROUP BY id"""
