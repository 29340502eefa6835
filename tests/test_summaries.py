"""Summaries of many columns equal NumPy's, whatever is missing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.features import fit_scaler
from tessera.operators.matrix import moments


def test_moments_and_scales_take_one_pass_and_equal_numpy(spark):
    rows = np.random.default_rng(3).normal(1e6, [1.0, 5.0, 0.1], (500, 3))
    rows[:, 1] += 3 * rows[:, 0]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame(rows.tolist(), "a double, b double, c double").repartition(7)
    m = moments(df.mapInArrow(counted, df.schema), ["a", "b", "c"])
    assert read.value == m.n == 500
    assert m.means == pytest.approx(rows.mean(axis=0)) and m.stds == pytest.approx(rows.std(axis=0))
    assert m.corr == pytest.approx(np.corrcoef(rows.T))
    gaps = df.select(F.when(F.col("a") > 1e6, F.col("a")).alias("a"), F.lit(None).cast("double").alias("none"), F.lit(0.1).alias("same"))
    scaler, seen = fit_scaler(gaps, ["a", "none", "same"]), rows[rows[:, 0] > 1e6, 0]
    assert (scaler.means["a"], scaler.stds["a"]) == (pytest.approx(seen.mean()), pytest.approx(seen.std()))
    assert scaler.means["none"] is scaler.stds["none"] is None and scaler.stds["same"] == 0
    assert fit_scaler(gaps.limit(0), ["a"]).means == {"a": None}
