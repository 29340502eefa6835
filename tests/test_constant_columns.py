"""Constant, empty and very large values, spread over uneven partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import distributions, features, matrix, profile, stats


@pytest.fixture(scope="module")
def uneven(spark):
    """1,000 rows in partitions of many sizes with two constant columns, an empty one and one that varies."""
    rows = spark.range(1000).select(
        "id", F.lit(1.3).alias("a"), F.lit(1).alias("flag"), F.lit(None).cast("double").alias("empty"),
        (F.col("id") % 17).cast("double").alias("x"), F.when(F.col("id") % 3 == 0, "u").otherwise("v").alias("label"))
    return rows.repartition(13, F.sqrt("id").cast("int"))


def test_constants_have_no_association(uneven):
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in stats.correlation_matrix(uneven, ["a", "flag", "x", "empty"]).collect()}
    assert len(r) == 16 and r["x", "x"] == 1 and sum(v is not None for v in r.values()) == 1
    anova = {x["feature"]: x for x in stats.anova_f(uneven, ["a", "x", "empty"], "label").collect()}
    assert anova["a"]["f"] is None and anova["x"]["f"] is not None and (anova["empty"]["n"], anova["empty"]["f"]) == (0, None)
    points = {x["feature"]: x for x in stats.point_biserial(uneven.withColumn("y", F.col("id") % 2), ["flag", "empty", "x"], "y").collect()}
    assert points["flag"]["r"] is None and points["empty"]["n"] == 0 and points["x"]["r"] is not None


def test_constants_scale_to_zero_and_have_no_density(uneven):
    assert features.standardize(uneven, ["a"]).agg(F.min("a"), F.max("a")).first() == (0.0, 0.0)
    assert matrix.moments(uneven, ["a", "x"]).constant.tolist() == [True, False]
    assert {x["feature"] for x in distributions.density(profile.to_long(uneven, ["a", "x"]), points=5).collect()} == {"x"}


def test_correlation_over_pairwise_complete_rows_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(1e6, 1, (300, 3))
    x[:, 1] += x[:, 0]
    x[rng.random((300, 3)) < 0.2] = np.nan
    df = spark.createDataFrame([tuple(map(float, row)) for row in x], "a double, b double, c double")
    for row in stats.correlation_matrix(df, ["a", "b", "c"]).collect():
        i, j = "abc".index(row["feature_a"]), "abc".index(row["feature_b"])
        both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
        assert row["r"] == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-9)


def test_empty_columns_keep_their_row_and_large_keys_stay_apart(uneven, spark):
    for table in (profile.describe(uneven, ["x", "empty"]), profile.approx_describe(uneven, ["x", "empty"])):
        assert {x["feature"]: x["n"] for x in table.collect()} == {"x": 1000, "empty": 0}
    ids = spark.createDataFrame([(2**53 + i,) for i in range(4)], "id long")
    assert profile.distinct_counts(ids).first()["n_distinct"] == 4
