"""Incremental jobs: restarts lose nothing and count nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tessera.functions import month_start, week_start
from tessera.operators.versions import latest_per_key
from tessera.sources import read_table
from tessera.streaming import batches, intake

from .sqlcheck import assert_same_rows, duck


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "enrollments").select("id", "target", "ingested_at")


def test_latest_per_key_keeps_greatest_version(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t0), (1, "b", t0 + dt.timedelta(days=1)), (1, "b", t0 + dt.timedelta(days=1)),
            (2, "c", t0), (2, "c", t0)]
    df = spark.createDataFrame(rows, "id long, v string, ts timestamp")
    got = {r["id"]: r["v"] for r in latest_per_key(df, "id", "ts").collect()}
    assert got == {1: "b", 2: "c"}


def test_merge_resumes_after_stop_and_ignores_replays(spark, sf_small, scratch):
    source = _rows(spark, sf_small)
    root = f"{scratch}/merge"
    partial = batches.merge_batches(spark, source, root, stop_after=300)
    assert partial.count() < source.select("id").distinct().count()
    resumed = batches.merge_batches(spark, source, root)
    one_go = batches.merge_batches(spark, source, f"{scratch}/one_go")
    assert_same_rows(resumed.toPandas().sort_values("id").reset_index(drop=True),
                     one_go.toPandas().sort_values("id").reset_index(drop=True))
    want = duck(sf_small).sql(batches.MERGE_ENROLLMENT_BATCHES_SQL).df()
    assert_same_rows(resumed.select("id", "first_ingested_at", "last_ingested_at", "versions", "target").toPandas(),
                     want)
    replayed = batches.merge_batches(spark, source, root)
    assert replayed.exceptAll(resumed).count() == 0 and resumed.exceptAll(replayed).count() == 0


def test_fold_of_daily_deltas_equals_one_summary(spark, sf_small):
    source = _rows(spark, sf_small).withColumn("day", F.to_date("ingested_at"))
    days = [r[0] for r in source.select("day").distinct().collect()]
    early = source.filter(F.col("day") <= sorted(days)[len(days) // 2]).drop("day")
    late = source.filter(F.col("day") > sorted(days)[len(days) // 2]).drop("day")
    folded = batches.fold([batches.batch_summary(early), batches.batch_summary(late)])
    whole = batches.batch_summary(source.drop("day"))
    assert folded.exceptAll(whole).count() == 0 and whole.exceptAll(folded).count() == 0


def test_coverage_counts_copies_across_files_and_restarts(spark, scratch, sf_small):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for name in ("enrollments.parquet", "outcome_forecasts.parquet"):
        shutil.copy(os.path.join(sf_small, name), landing)
    first = intake.stream_forecast_coverage(spark, landing, f"{scratch}/work", pattern="outcome_forecasts*.parquet")
    one_go = {r["model"]: r for r in first.collect()}
    again = intake.stream_forecast_coverage(spark, landing, f"{scratch}/work", pattern="outcome_forecasts*.parquet")
    assert {r["model"]: r for r in again.collect()} == one_go  # nothing new has landed
    shutil.copy(os.path.join(sf_small, "outcome_forecasts.parquet"), f"{landing}/outcome_forecasts_2.parquet")
    twice = intake.stream_forecast_coverage(spark, landing, f"{scratch}/work", pattern="outcome_forecasts*.parquet")
    for row in twice.collect():
        before = one_go[row["model"]]
        assert row["n_rows"] == 2 * before["n_rows"]
        assert row["n_copies"] == before["n_rows"] + before["n_copies"]
        assert [row[c] for c in ("n_unknown_id", "n_no_label", "n_students")] == [before[c] for c in ("n_unknown_id", "n_no_label", "n_students")]


def test_merge_takes_missing_days_and_late_rows(spark, scratch):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour)
    rows = [(i, f"v{n}", day(n)) for n in range(1, 6) for i in (1, 2)]
    frame = lambda kept: spark.createDataFrame(kept, "id long, target string, ingested_at timestamp")
    root = f"{scratch}/merge"
    batches.merge_batches(spark, frame([r for r in rows if r[2].day in (1, 3, 4)]), root)
    late = [*rows, (3, "new", day(4, 5)), (1, "last", day(5, 9))]  # days 2 and 5 and more rows of day 4 land later
    got = batches.merge_batches(spark, frame(late), root).collect()
    assert {(r["id"], r["versions"], r["target"]) for r in got} == {(1, 6, "last"), (2, 5, "v5"), (3, 1, "new")}


def _land(spark, df, staging: str, landing: str, name: str) -> None:
    """Write ``df`` as one Parquet file and move it into the landing folder under ``name``."""
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    shutil.copyfile(os.path.join(staging, part), os.path.join(landing, name))


def test_weekly_intake_stream_survives_restart(spark, sf_small, scratch):
    # Land the table in two files split by ingestion time, stream the first,
    # then restart on the same work folder after the second lands.
    raw = read_table(spark, sf_small, "enrollments")
    cut = raw.agg(F.expr("percentile_approx(unix_micros(ingested_at), 0.5)")).collect()[0][0]
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    _land(spark, raw.filter(F.unix_micros("ingested_at") <= cut), f"{scratch}/s1", landing, "part1.parquet")
    first = intake.stream_weekly_intake(spark, landing, work, pattern="*.parquet")
    assert first.count() > 0
    _land(spark, raw.filter(F.unix_micros("ingested_at") > cut), f"{scratch}/s2", landing, "part2.parquet")
    resumed = intake.stream_weekly_intake(spark, landing, work, pattern="*.parquet")
    want = duck(sf_small).sql(intake.STREAM_WEEKLY_INTAKE_SQL).df()
    assert_same_rows(resumed.toPandas(), want)
    again = intake.stream_weekly_intake(spark, landing, work, pattern="*.parquet")
    assert_same_rows(again.toPandas(), want)


def test_forecast_accuracy_counts_labels_that_land_later(spark, sf_small, scratch):
    forecasts, labels = read_table(spark, sf_small, "outcome_forecasts"), read_table(spark, sf_small, "enrollments")
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    half = F.pmod("forecast_id", F.lit(2)) == 0
    _land(spark, forecasts.filter(half), f"{scratch}/s1", landing, "part1.parquet")
    os.makedirs(f"{landing}/enrollments.parquet")
    _land(spark, labels.filter("id % 3 = 0"), f"{scratch}/s2", f"{landing}/enrollments.parquet", "a.parquet")
    intake.stream_forecast_accuracy(spark, landing, work, pattern="part*.parquet")
    _land(spark, forecasts.filter(~half), f"{scratch}/s3", landing, "part2.parquet")
    _land(spark, labels.filter("id % 3 <> 0"), f"{scratch}/s4", f"{landing}/enrollments.parquet", "b.parquet")
    got = intake.stream_forecast_accuracy(spark, landing, work, pattern="part*.parquet").toPandas()
    assert_same_rows(got, duck(sf_small).sql(intake.STREAM_FORECAST_ACCURACY_SQL).df())


def test_tables_stored_as_folders_stream_like_single_files(spark, sf_small, scratch):
    folder = f"{scratch}/tables"
    for name in ("enrollments", "outcome_forecasts"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (intake.stream_weekly_intake, intake.stream_forecast_accuracy, intake.stream_forecast_coverage):
        work = f"{scratch}/{job.__name__}"
        want = job(spark, sf_small).toPandas()
        assert len(want) > 0
        assert_same_rows(job(spark, folder, work).toPandas(), want)
        assert_same_rows(job(spark, folder, work).toPandas(), want)  # started again


def test_weeks_months_and_days_follow_utc_in_any_session(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(1, 1717200000), (2, 1717372800), (3, 1717286399)], "id long, s long") \
        .select("id", F.lit("Graduate").alias("target"), F.timestamp_seconds("s").alias("ingested_at"))  # 1 and 3 June 2024, midnight; 1 June, last second
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(str(r.w), str(r.m)) for r in rows.select(week_start(F.col("ingested_at")).alias("w"), month_start(F.col("ingested_at")).alias("m")).collect()]
        assert got == [("2024-05-27", "2024-06-01"), ("2024-06-03", "2024-06-01"), ("2024-05-27", "2024-06-01")]
        assert batches.merge_batches(spark, rows, scratch).count() == 3
        assert {str(r.day): r.n_rows for r in batches.commits(spark, scratch).collect()} == {"2024-06-01": 2, "2024-06-03": 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
