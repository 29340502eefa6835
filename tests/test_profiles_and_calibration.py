"""Risk profiles and calibrated scores against plain versions over small made-up rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import calibration as CB
from tessera.operators.profiles import risk_profiles
from tessera.plans.forecasts import calibrate_forecasts, forecasts_with_truth
from tessera.plans.risk import dropout_risk_profiles


def plain_profiles(rows: pd.DataFrame, cols: list[str], percent: int) -> dict:
    rates = {(): (len(rows), int(rows["hit"].sum()))}
    for size in (1, 2, 3):
        for chosen in combinations(sorted(cols), size):
            for values, group in rows.dropna(subset=list(chosen)).groupby(list(chosen)):
                rates[tuple(zip(chosen, map(int, values)))] = (len(group), int(group["hit"].sum()))
    found = {}
    for traits, (n, hits) in rates.items():
        if traits and n * 100 >= percent * len(rows):
            bar = max(rates[part][1] / rates[part][0] for size in range(len(traits)) for part in combinations(traits, size))
            if hits / n > bar:
                found[" & ".join(f"{c}={v}" for c, v in traits)] = (n, hits, hits / n, hits / n - bar)
    return found


def test_profiles_equal_a_plain_search(spark):
    random = np.random.default_rng(3)
    rows = pd.DataFrame({c: random.integers(0, k, 900) for c, k in (("d", 2), ("b", 3), ("c", 2), ("a", 40))}).astype("Int64")
    rows.loc[::7, "b"] = None
    rows["hit"] = random.random(900) < 0.2 + 0.5 * ((rows["b"] == 1) & (rows["c"] == 1)).fillna(False).astype(float)
    df = spark.createDataFrame([tuple(None if pd.isna(v) else v if isinstance(v, bool) else int(v) for v in r) for r in rows.itertuples(index=False)],
                               "d int, b int, c int, a int, hit boolean")
    got = {r.profile: (r.n, r.n_outcome, r.rate, r.gain) for r in risk_profiles(df, ["d", "b", "c", "a"], "hit", 2).collect()}
    want = plain_profiles(rows, ["d", "b", "c", "a"], 2)
    assert len(want) > 5 and any(name.count("&") == 2 for name in want) and got == want
    assert risk_profiles(df.limit(0), ["a", "b"], "hit").count() == 0


def test_profiles_of_students(spark, sf_small):
    rows = dropout_risk_profiles(spark, sf_small).toPandas()
    assert len(rows) and (rows["gain"] > 0).all() and rows["profile"].is_unique
    assert np.allclose(rows["dropout_rate"], rows["n_dropouts"] / rows["n"])


def plain_curve(scores, outcomes):
    blocks = []
    for score, group in pd.Series(outcomes, dtype=float).groupby(np.asarray(scores)):
        blocks.append([group.sum(), len(group), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, held = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + held]
    return [x for b in blocks for x in b[2]], [b[0] / b[1] for b in blocks for _ in b[2]]


def test_curves_interpolate_and_leave_gaps_null(spark):
    rows = [("m", 0.2, 0), ("m", 0.2, 1), ("m", 0.4, 0), ("m", 0.8, 1), ("m", 0.6, None), ("m", 0.0, None), ("m", 1.0, None), ("m", None, 1),
            ("m", float("nan"), 1), ("empty", 0.5, None), (None, 0.5, None)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "i int, model string, score double, outcome int")
    curves = CB.fit_curves(df, "model", "score", "outcome")
    got = [r.p for r in CB.calibrate(df, curves, "model", "score", "p").orderBy("i").collect()]
    third = pytest.approx(1 / 3)
    assert got == [third, third, third, 1, pytest.approx(2 / 3), third, 1, None, None, None, None]
    assert CB.calibrate(df, {}, "model", "score", "p").filter("p IS NULL").count() == len(rows)
    assert CB.fit_curves(df.limit(0), "model", "score", "outcome") == {}


def test_calibrated_forecasts_equal_a_plain_curve(spark, sf_small):
    got = calibrate_forecasts(spark, sf_small).toPandas().set_index("forecast_id")
    known = forecasts_with_truth(spark, sf_small).filter(F.col("truth").isNotNull()).toPandas().dropna(subset=["score_dropout"])
    for _, rows in known.groupby("model"):
        x, y = plain_curve(rows["score_dropout"], (rows["truth"] == "Dropout").to_numpy())
        assert np.allclose(got.loc[rows["forecast_id"], "p_dropout"], np.interp(rows["score_dropout"], x, y))
