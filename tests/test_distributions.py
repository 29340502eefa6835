"""Densities, counts and ranks against plain sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import distributions as D
from tessera.operators import profile as P


def test_density_equals_the_sum_over_all_values(spark):
    rng = np.random.default_rng(9)
    values = {"wide": np.r_[rng.normal(100, 3, 3000).round(1), 999.0], "even": rng.random(50), "two": np.array([0.0, 1.0])}
    rows = spark.createDataFrame([(name, float(v)) for name, part in values.items() for v in part] + [("one", 1.0), ("flat", 2.0), ("flat", 2.0)], "feature string, value double")
    got = D.density(rows).toPandas()
    assert set(got["feature"]) == set(values)
    for name, part in values.items():
        h = part.std(ddof=1) * len(part) ** -0.2
        x = np.linspace(part.min(), part.max(), 200)
        want = np.exp(-0.5 * ((x[:, None] - part) / h) ** 2).sum(axis=1) / (len(part) * h * np.sqrt(2 * np.pi))
        own = got[got["feature"] == name].sort_values("point")
        assert own["point"].tolist() == list(range(1, 201)) and np.allclose(own["x"], x)
        assert np.allclose(own["density"], want, rtol=1e-9, atol=1e-25)
        assert np.allclose(own["scaled_count"], want * len(part) * (part.max() - part.min()) / 30, rtol=1e-9, atol=1e-20)


def test_values_are_spread_over_the_grid_points_they_reach(spark):
    many = spark.range(200_000).select(F.lit("x").alias("feature"), (F.col("id") % 1000).cast("double").alias("value"))
    stats = D._bandwidth_stats(many, ["feature"]).first()
    assert 2 * D.REACH * stats.h < 0.8 * (stats.hi - stats.lo)  # so no value is spread over all of it
    got = D.density(many).toPandas().sort_values("point")
    assert np.isclose(np.trapezoid(got["density"], got["x"]), 1, atol=0.05)


def test_crosstab_has_every_pair_of_levels(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", None), (None, 3)], "r string, c int")
    assert sorted(tuple(row) for row in P.crosstab(rows, "r", "c").collect()) == [("a", 1, 2), ("a", 2, 0), ("b", 1, 0), ("b", 2, 1)]
    assert sorted(tuple(row) for row in P.crosstab_normalized(rows, "r", "c", "row", "col").collect()) == [("a", 1, 2, 1.0), ("a", 2, 0, 0.0), ("b", 1, 0, 0.0), ("b", 2, 1, 1.0)]
    assert P.crosstab(rows.filter("false"), "r", "c").count() == 0


def test_many_values_are_ranked_in_ranges(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") < 20_000, F.col("id")).otherwise(F.col("id") % 100).alias("v")) \
        .union(spark.createDataFrame([(None,)], "v long"))
    got = P.value_counts(rows, "v").toPandas()
    want = got.sort_values(["n", "v"], ascending=[False, True])
    assert len(got) == 20_000 and got["n"].sum() == 30_000 and want["rank"].tolist() == list(range(1, 20_001))
