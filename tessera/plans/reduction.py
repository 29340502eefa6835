"""Principal component jobs over the scaled numeric features.

Components are fitted on current records complete in every numeric
feature, after z-scoring with the population standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import reduce as R
from tessera.plans.common import complete_rows, current_enrollments, load_roles

# Cumulative share of variance the kept components must exceed.
VARIANCE_KEPT = 0.95


def _fitted(spark: SparkSession, data_dir: str):
    roles = load_roles(spark, data_dir)
    rows = complete_rows(current_enrollments(spark, data_dir), roles.numeric) \
        .select("id", *roles.numeric)
    return rows, R.fit_pca(rows, roles.numeric, scale=True)


def pca_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete record projected on the first three components."""
    rows, model = _fitted(spark, data_dir)
    return model.transform(rows, 3).select("id", "PC1", "PC2", "PC3")


def pca_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the fewest components explaining more than 95% of variance, long form."""
    rows, model = _fitted(spark, data_dir)
    return model.scores_long(rows, model.kept_for(VARIANCE_KEPT), keep=["id"])


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and running share of variance of every component."""
    _, model = _fitted(spark, data_dir)
    return model.explained_variance(spark, model.kept_for(VARIANCE_KEPT))


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of each numeric feature on each kept component."""
    _, model = _fitted(spark, data_dir)
    return model.loadings(spark, model.kept_for(VARIANCE_KEPT))


def pca_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of absolute loadings per feature over the kept components."""
    return R.loading_importance(pca_loadings(spark, data_dir))


def top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty features weighing most in the first component."""
    _, model = _fitted(spark, data_dir)
    return R.top_loadings(model.loadings(spark, 1), component=1, k=20)
