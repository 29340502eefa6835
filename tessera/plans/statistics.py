"""Collinearity and feature-outcome association jobs over the current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import CLASSES, class_index
from tessera.operators import features as FT
from tessera.operators import stats as ST
from tessera.operators.profile import distinct_counts
from tessera.plans.common import (
    BINARY_LEVELS,
    complete_rows,
    current_enrollments,
    labelled_enrollments,
    load_roles,
)
from tessera.plans.profiling import multilevel_categoricals
from tessera.plans.sql_common import LABELLED_CTE, NUMERIC_FEATURES, union_per_column
from tessera.sources import materialize, new_location

# Substrings that mark class-rate columns made by target encoding.
RATE_MARKERS = tuple(f"_{c}" for c in CLASSES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric features, pairwise complete."""
    roles = load_roles(spark, data_dir)
    return ST.correlation_matrix(current_enrollments(spark, data_dir), roles.numeric)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of numeric features once: the strict lower triangle."""
    roles = load_roles(spark, data_dir)
    corr = ST.correlation_matrix(current_enrollments(spark, data_dir), roles.numeric)
    return ST.correlation_pairs(corr, roles.numeric)


def _ranked_vif(v: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("vif").desc_nulls_last(), F.col("feature"))
    return v.withColumn("rank", F.row_number().over(w).cast("int"))


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of each numeric feature over complete rows."""
    roles = load_roles(spark, data_dir)
    rows = complete_rows(current_enrollments(spark, data_dir), roles.numeric).select(*roles.numeric)
    return _ranked_vif(ST.vif(spark, rows, roles.numeric))


def encoded_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation after target encoding: every class-rate column is
    in the span of its siblings, so its inflation is infinite."""
    roles = load_roles(spark, data_dir)
    lab = labelled_enrollments(spark, data_dir).select("label", *roles.numeric, *roles.categorical)
    lab = materialize(spark, lab, new_location(spark, "labelled_rows"))  # read by each pass below
    feats = multilevel_categoricals(lab, roles.categorical)
    enc = FT.fit_target_encoder(lab, feats, "label", CLASSES)
    encoded = enc.transform(lab)
    cols = list(roles.numeric) + enc.encoded_columns()
    rows = complete_rows(encoded, cols).select(*cols)
    return ST.vif(spark, rows, cols)


def anova_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of each numeric feature across the three outcomes."""
    roles = load_roles(spark, data_dir)
    return ST.anova_f(labelled_enrollments(spark, data_dir), roles.numeric, "label")


def binary_flags(df: DataFrame, categorical) -> list[str]:
    counts = {r.column_name: r.n_distinct for r in distinct_counts(df, list(categorical)).collect()}
    return [c for c in categorical if counts.get(c, 0) <= BINARY_LEVELS]


def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each binary flag with the sorted outcome index."""
    roles = load_roles(spark, data_dir)
    lab = labelled_enrollments(spark, data_dir).select("label", *roles.categorical)
    flags = binary_flags(lab, roles.categorical)
    indexed = lab.withColumn("__y", class_index(F.col("label")))
    return ST.point_biserial(indexed, flags, "__y")


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA F for many-valued features, point-biserial r for two-valued ones, ranked."""
    roles = load_roles(spark, data_dir)
    lab = labelled_enrollments(spark, data_dir).select("label", *roles.numeric, *roles.categorical)
    counts = {r.column_name: r.n_distinct
              for r in distinct_counts(lab, list(roles.numeric + roles.categorical)).collect()}
    many = [c for c in roles.numeric if counts.get(c, 0) > BINARY_LEVELS]
    two = [c for c in roles.features if counts.get(c, 0) <= BINARY_LEVELS]
    indexed = lab.withColumn("__y", class_index(F.col("label")))
    anova = ST.anova_f(lab, many, "label")
    biserial = ST.point_biserial(indexed, two, "__y")
    return ST.rank_features(anova, biserial)


def top_ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine strongest ANOVA-ranked features, class-rate columns excluded."""
    ranked = rank_features(spark, data_dir).filter(F.col("method") == "anova")
    top = ST.top_features(ranked, "score", k=9, exclude_substrings=RATE_MARKERS)
    return top.select("position", "feature", "score", "p_value")


# ---------------------------------------------------------------- equivalent SQL

# With three classes the ANOVA p-value has the closed form (1 + 2F/d2)^(-d2/2).
ANOVA_F_SQL = f"""WITH {LABELLED_CTE},
long AS (
""" + union_per_column(
    "SELECT '{c}' AS feature, label, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM lab",
    NUMERIC_FEATURES) + """
),
g AS (SELECT feature, label, count(v) AS nk, avg(v) AS mk, var_pop(v) AS vk
      FROM long WHERE v IS NOT NULL GROUP BY feature, label),
t AS (SELECT feature, sum(nk) AS n, count(*) AS k, sum(nk * mk) / sum(nk) AS grand FROM g GROUP BY feature),
s AS (SELECT g.feature, t.n, t.k, sum(g.nk * (g.mk - t.grand) ^ 2) AS ssb, sum(g.nk * g.vk) AS ssw
      FROM g JOIN t USING (feature) GROUP BY g.feature, t.n, t.k),
f AS (SELECT feature, n, k, CASE WHEN ssw > 0 AND k >= 2 AND n > k
                            THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f FROM s)
SELECT feature, n::BIGINT AS n, f,
       CASE WHEN f IS NOT NULL AND k = 3 THEN pow(1 + 2 * f / (n - k), -(n - k) / 2.0) END AS p_value
FROM f"""
