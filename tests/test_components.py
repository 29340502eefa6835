"""Component and ranking tables against NumPy, over the given intake records."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.operators import stats as ST
from tessera.plans import reduction, statistics
from tessera.plans.common import complete_rows, current_enrollments, load_roles


@pytest.fixture(scope="module")
def plain(spark, sf_small):
    """Feature names, keys, scaled values, variance shares and axes, each axis with its largest weight positive."""
    names = list(load_roles(spark, sf_small).numeric)
    rows = complete_rows(current_enrollments(spark, sf_small), names).select("id", *names).toPandas()
    x = rows[names].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / len(z))
    values, axes = values[::-1], axes[:, ::-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(names))])
    return names, rows["id"].to_numpy(), z, values / values.sum(), axes


def test_explained_variance_and_scores(spark, sf_small, plain):
    names, ids, z, shares, axes = plain
    kept = int((shares.cumsum() <= 0.95).sum()) + 1
    got = reduction.explained_variance(spark, sf_small).orderBy("component").toPandas()
    assert np.allclose(got["ratio"], shares, atol=1e-9) and np.allclose(got["cumulative"], shares.cumsum(), atol=1e-9)
    assert got["kept"].tolist() == [i < kept for i in range(len(names))]
    scores = reduction.pca_by_variance(spark, sf_small).toPandas().pivot(index="id", columns="component", values="score").loc[ids]
    assert np.allclose(scores.to_numpy(), z @ axes[:, :kept], atol=1e-6)


def test_loadings_and_what_is_ranked_by_them(spark, sf_small, plain):
    names, _, _, shares, axes = plain
    kept = int((shares.cumsum() <= 0.95).sum()) + 1
    got = reduction.pca_loadings(spark, sf_small).toPandas().pivot(index="feature", columns="component", values="loading").loc[names]
    assert np.allclose(got.to_numpy(), axes[:, :kept], atol=1e-7)
    weight = dict(zip(names, np.abs(axes[:, :kept]).sum(axis=1)))
    ranked = reduction.pca_feature_importance(spark, sf_small).orderBy("rank").collect()
    assert [row.feature for row in ranked] == sorted(names, key=lambda name: -weight[name])
    assert np.allclose([row.importance for row in ranked], sorted(weight.values(), reverse=True))
    first = dict(zip(names, np.abs(axes[:, 0])))
    top = reduction.top_loadings(spark, sf_small).orderBy("position").collect()
    assert np.allclose([row.abs_loading for row in top], sorted(first.values(), reverse=True)[:20])


def test_correlation_pairs_are_the_lower_triangle(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40, 4)) @ rng.normal(size=(4, 4))
    names = ["d", "b", "c", "a"]
    rows = spark.createDataFrame([tuple(map(float, row)) for row in x], names)
    got = {(row.feature_a, row.feature_b): row.r for row in ST.correlation_pairs(ST.correlation_matrix(rows, names), names).collect()}
    want = np.corrcoef(x.T)
    assert set(got) == {(names[i], names[j]) for i in range(4) for j in range(i)}
    assert all(np.isclose(got[names[i], names[j]], want[i, j]) for i in range(4) for j in range(i))


def test_features_are_ranked_within_their_method(spark, sf_small):
    ranked = statistics.rank_features(spark, sf_small).toPandas()
    for method, part in ranked.groupby("method"):
        part = part.sort_values("rank")
        strength = part["score"].abs().to_numpy(float)
        assert part["rank"].tolist() == list(range(1, len(part) + 1)) and (np.diff(strength[~np.isnan(strength)]) <= 1e-12).all(), method


def test_top_features_leave_names_out_before_they_are_counted(spark):
    scores = spark.createDataFrame([("a", 5.0), ("rate_Dropout", 9.0), ("b", None), ("c", 7.0), ("d", 5.0)], "feature string, f double")
    top = ST.top_features(scores, "f", k=3, exclude_substrings=["_Dropout"])
    assert [(row.position, row.feature) for row in top.orderBy("position").collect()] == [(1, "c"), (2, "a"), (3, "d")]
