"""Versions of a record: periods without gaps, and what each correction changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans.history import ENROLLMENT_HISTORY_SQL, enrollment_history, version_history

from .sqlcheck import assert_same_rows, duck


def test_periods_meet_and_changes_are_named(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, day(5), "b", None, 1.0), (1, day(1), "a", None, float("nan")), (1, day(1), "a", None, float("nan")),
            (1, day(3), "a", None, float("nan")), (1, day(9), "b", 4, None), (2, day(2), None, None, None)]
    df = spark.createDataFrame(rows, "id long, ingested_at timestamp, target string, `odd name` int, gdp double").repartition(4)
    got = [(r["id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["changed_columns"])
           for r in version_history(df).orderBy("id", "valid_from").collect()]
    assert got == [(1, 1, 3, []), (1, 3, 5, []), (1, 5, 9, ["target", "gdp"]), (1, 9, None, ["odd name", "gdp"]), (2, 2, None, [])]
    assert version_history(df.limit(0)).count() == 0


def test_enrollment_history_matches_sql(spark, sf_checked):
    got = enrollment_history(spark, sf_checked).withColumn("changed_columns", F.array_join("changed_columns", ","))
    want = duck(sf_checked).sql("SELECT * REPLACE (array_to_string(changed_columns, ',') AS changed_columns) "
                                f"FROM ({ENROLLMENT_HISTORY_SQL})")
    assert_same_rows(got.toPandas(), want.df())
