"""Operators on a small table with answers worked out by hand and with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import class_index
from tessera.operators import distributions as D
from tessera.operators import features as FT
from tessera.operators import profile as P
from tessera.operators import stats as ST

TINY = [
    (1, 10, 0, 1.0, 2.0, "A", "A", 0.9),
    (2, 10, 1, 2.0, 1.0, "A", "A", 0.6),
    (3, 10, 0, 3.0, 4.0, "B", "A", 0.6),
    (4, 20, 1, 4.0, 3.0, "A", "C", 0.3),
    (5, 20, 0, 5.0, 6.0, "B", "C", 0.2),
    (6, 30, 1, 6.0, 5.0, "C", "C", 0.3),
    (7, 30, 1, 7.0, 8.0, "C", "C", 0.1),
    (8, 30, 1, 20.0, 7.0, "C", "C", 0.1),
]
SCHEMA = "id long, cat int, flag int, x double, z double, y string, pred string, score_a double"
CLASSES3 = ["A", "B", "C"]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, SCHEMA)


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_crosstab_normalized_shares(tiny):
    rows = by(P.crosstab_normalized(tiny, "y", "flag").collect(), "y", "flag")
    assert rows[("A", 1)]["share"] == pytest.approx(2 / 3)
    assert rows[("B", 1)]["share"] == 0 and rows[("B", 1)]["n"] == 0
    assert rows[("C", 1)]["share"] == 1
    assert len(rows) == 6


def test_class_rates(tiny):
    rows = by(P.class_rates(tiny, ["cat"], "y", CLASSES3).collect(), "category", "class")
    expected = {10: (2 / 3, 1 / 3, 0), 20: (0.5, 0.5, 0), 30: (0, 0, 1)}
    for cat, rates in expected.items():
        for cls, rate in zip(CLASSES3, rates):
            assert rows[(cat, cls)]["rate"] == pytest.approx(rate)


def test_describe_quartiles(tiny):
    row = P.describe(tiny, ["x"]).collect()[0]
    assert (row["n"], row["mean"], row["std"]) == (8, pytest.approx(6), pytest.approx(6))
    assert (row["q1"], row["median"], row["q3"]) == (pytest.approx(2.75), pytest.approx(4.5), pytest.approx(6.25))


def test_histogram_bins(tiny):
    rows = sorted(D.histogram(P.to_long(tiny, ["x"]), bins=4).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == [5, 2, 0, 1]
    assert [r["lo"] for r in rows] + [rows[-1]["hi"]] == pytest.approx([1, 5.75, 10.5, 15.25, 20])


def test_density_value(tiny):
    rows = by(D.density(P.to_long(tiny, ["x"]), points=20).collect(), "point")
    assert rows[6]["x"] == pytest.approx(6)
    assert rows[6]["density"] == pytest.approx(0.070801, abs=1e-6)


def test_binned_density_within_bound(tiny):
    exact = by(D.density(P.to_long(tiny, ["x"]), points=50).collect(), "point")
    approx = by(D.binned_density(P.to_long(tiny, ["x"]), points=50, fine_bins=1000).collect(), "point")
    h, w = 3.958524, 19 / 1000
    for k, r in exact.items():
        assert abs(approx[k]["density"] - r["density"]) <= 0.242 * (w / 2) / h ** 2 + 1e-12


def test_correlation_and_vif(spark, tiny):
    rows = by(ST.correlation_matrix(tiny, ["x", "z"]).collect(), "feature_a", "feature_b")
    assert rows[("x", "z")]["r"] == pytest.approx(0.660973, abs=1e-6)
    assert rows[("z", "x")]["r"] == rows[("x", "z")]["r"] and rows[("x", "x")]["r"] == 1
    vifs = by(ST.vif(spark, tiny, ["x", "z"]).collect(), "feature")
    assert vifs["x"]["vif"] == pytest.approx(1.775839, abs=1e-6)


def test_anova_and_point_biserial(tiny):
    a = ST.anova_f(tiny, ["x"], "y").collect()[0]
    assert a["f"] == pytest.approx(2.396373, abs=1e-6)
    assert a["p_value"] == pytest.approx(0.186279, abs=1e-6)
    indexed = tiny.withColumn("yi", class_index(F.col("y"), CLASSES3))
    b = ST.point_biserial(indexed, ["flag"], "yi").collect()[0]
    assert b["r"] == pytest.approx(0.298142, abs=1e-6)
    n, r = 8, b["r"]
    t = r * math.sqrt((n - 2) / (1 - r * r))
    # Two-sided t-test p-value by numeric integration of the t density, as an independent check.
    grid = np.linspace(abs(t), 200, 400001)
    dens = (1 + grid ** 2 / (n - 2)) ** (-(n - 1) / 2)
    norm = math.gamma((n - 1) / 2) / (math.sqrt((n - 2) * math.pi) * math.gamma((n - 2) / 2))
    assert b["p_value"] == pytest.approx(2 * norm * np.trapezoid(dens, grid), abs=1e-4)


def test_standardize_and_weights(tiny):
    scaled = by(FT.standardize(tiny, ["x"]).collect(), "id")
    assert scaled[1]["x"] == pytest.approx(-0.890871, abs=1e-6)
    weights = by(FT.class_weights(tiny, "y").collect(), "class")
    assert weights["A"]["weight"] == pytest.approx(8 / 9) and weights["B"]["weight"] == pytest.approx(4 / 3)


def test_constant_and_collinear_columns(spark, tiny):
    df = tiny.withColumn("k", F.lit(3.0)).withColumn("xz", F.col("x") + F.col("z"))
    assert {r["k"] for r in FT.standardize(df, ["k"]).collect()} == {0.0}
    corr = by(ST.correlation_matrix(df, ["x", "k"]).collect(), "feature_a", "feature_b")
    assert corr[("x", "k")]["r"] is None
    assert ST.anova_f(df, ["k"], "y").collect()[0]["f"] is None
    vifs = by(ST.vif(spark, df, ["x", "z", "xz", "flag"]).collect(), "feature")
    assert all(math.isinf(vifs[c]["vif"]) for c in ("x", "z", "xz"))
    assert math.isfinite(vifs["flag"]["vif"])


def test_awkward_column_names(spark):
    # Column names made up for the test, with quote, slash, parentheses and dot.
    df = spark.createDataFrame([(1, 1.0, 2.0, "A"), (2, 2.0, 1.0, "B"), (3, 4.0, 3.0, "A")],
                               "id long, `Mother's job` double, `a/b (c)` double, `x.y` string")
    names = ["Mother's job", "a/b (c)"]
    assert P.describe(df, names).count() == 2
    assert ST.correlation_matrix(df, names).count() == 4
    assert P.missing_counts(df).count() == 4
    assert P.class_rates(df.withColumn("g", F.lit(1)), ["g"], "x.y", ["A", "B"]).count() == 2


def test_read_csv_null_token(spark, scratch):
    path = f"{scratch}/tiny.csv"
    with open(path, "w") as fh:
        fh.write("id,score\n1,2.5\n2,NA\n3,4\n")
    from tessera.sources import read_csv
    df = read_csv(spark, path)
    assert dict(df.dtypes)["score"] == "double"
    assert [r["score"] for r in df.orderBy("id").collect()] == [2.5, None, 4.0]


def test_bucketed_running_sums_match_cumulative_sums(spark):
    from tessera.operators.ordered import running_sums
    rng = np.random.default_rng(7)
    rows = []
    for g, size in (("big", 400), ("small", 3), ("one", 1)):
        values = rng.choice(np.arange(10_000), size=size, replace=False).astype(float)
        rows += [(g, float(v), int(rng.integers(0, 5))) for v in values]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    for descending in (False, True):
        got = running_sums(df, ["g"], "v", {"cum": "c"}, descending=descending, totals={"n": "c"},
                           buckets=5).toPandas()
        for g, part in got.groupby("g"):
            part = part.sort_values("v", ascending=not descending)
            assert part["cum"].tolist() == part["c"].cumsum().tolist()
            assert set(part["n"]) == {part["c"].sum()}
