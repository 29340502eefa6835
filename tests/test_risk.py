"""Students at risk: the model equals a plain NumPy fit, and ranks equal a plain sort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.plans.common import labelled_enrollments, load_roles
from tessera.plans.risk import rank_students_at_risk, rank_within


def test_ranks_equal_a_plain_sort(spark):
    random = np.random.default_rng(1)
    rows = pd.DataFrame({"id": np.arange(3000), "course": random.choice([1.0, 2.0, np.nan], 3000, p=[0.8, 0.1, 0.1]),
                         "p": np.where(random.random(3000) < 0.3, 0.5, random.random(3000))})
    df = spark.createDataFrame(rows).withColumn("course", F.when(~F.isnan("course"), F.col("course")).cast("int"))
    got = rank_within(df, "course", "p", "id").toPandas().set_index("id")["rank"].sort_index()
    ordered = rows.fillna({"course": -1}).sort_values(["p", "id"], ascending=[False, True])
    want = (ordered.groupby("course").cumcount() + 1).sort_index()
    assert (got.to_numpy() == want.to_numpy()).all()


def test_risk_equals_a_plain_fit(spark, sf_small):
    roles = load_roles(spark, sf_small)
    rows = labelled_enrollments(spark, sf_small).select("id", "label", *roles.numeric, *roles.categorical).toPandas()
    fit = rows["label"] != "Enrolled"
    left = (rows["label"] == "Dropout").astype(float)
    columns = []
    for name in (*roles.numeric, *roles.categorical):
        values = rows[name].astype(float)
        if name in roles.categorical and values[fit].nunique() > 2:
            values = values.map(left[fit].groupby(values[fit]).mean()).fillna(left[fit].mean())
        values = values.fillna(values[fit].mean())
        spread = values[fit].std(ddof=0) if values[fit].nunique() > 1 else 0
        columns.append((values - values[fit].mean()) / spread if spread else values * 0)
    x = np.c_[np.ones(len(rows)), np.array(columns).T]
    y, train = left[fit].to_numpy(), x[fit]
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    beta, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-train @ beta))
        beta += np.linalg.solve((train * (weight * p * (1 - p))[:, None]).T @ train + ridge, train.T @ (weight * (y - p)) - ridge @ beta)
    want = pd.Series(1 / (1 + np.exp(-x @ beta)), rows["id"])[(~fit).to_numpy()].sort_index()
    got = rank_students_at_risk(spark, sf_small).toPandas().set_index("id").sort_index()
    assert list(got.index) == list(want.index)
    assert np.allclose(got["p_dropout"], want, atol=1e-4)
