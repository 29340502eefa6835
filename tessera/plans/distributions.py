"""Distribution jobs over the numeric features of the current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import distributions as D
from tessera.operators.profile import to_long
from tessera.plans.common import current_enrollments, labelled_enrollments, load_roles
from tessera.plans.sql_common import CURRENT_CTE, NUMERIC_FEATURES, union_per_column


def numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, value) for every present numeric value of the current records."""
    roles = load_roles(spark, data_dir)
    return to_long(current_enrollments(spark, data_dir), roles.numeric)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of each numeric feature."""
    return D.histogram(numeric_values(spark, data_dir), bins=30)


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric feature on 200 points."""
    return D.density(numeric_values(spark, data_dir), points=200)


def binned_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density from 1,000-bin stand-ins: cheaper, within a known error."""
    return D.binned_density(numeric_values(spark, data_dir), points=200, fine_bins=1000)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome, the density curve and box statistics of each numeric feature."""
    roles = load_roles(spark, data_dir)
    long_df = to_long(labelled_enrollments(spark, data_dir), roles.numeric, ids=["label"]) \
        .withColumnRenamed("label", "class")
    return D.class_distribution(long_df, ["feature", "class"], points=100)


def outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual values of each numeric feature, for review before cleaning.

    Per feature over the current records: the box fences at 1.5 × IQR, how
    many values fall below and above them, the share they make up, and the
    most extreme values on each side.
    """
    long_df = numeric_values(spark, data_dir)
    box = D.box_stats(long_df, ["feature"])
    fences = box.select("feature", "q1", "q3",
                        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    flagged = long_df.join(F.broadcast(fences), "feature").groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") < F.col("lower_fence")).alias("n_low"),
        F.count_if(F.col("value") > F.col("upper_fence")).alias("n_high"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return fences.join(flagged, "feature").select(
        "feature", "n", "q1", "q3", "lower_fence", "upper_fence", "n_low", "n_high",
        ((F.col("n_low") + F.col("n_high")) / F.col("n")).alias("outlier_share"), "min", "max")


# ---------------------------------------------------------------- equivalent SQL

HISTOGRAM_SQL = f"""WITH {CURRENT_CTE},
long AS (
""" + union_per_column(
    "SELECT '{c}' AS feature, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM cur",
    NUMERIC_FEATURES) + """
),
vals AS (SELECT * FROM long WHERE v IS NOT NULL),
st AS (SELECT feature, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals GROUP BY feature),
w AS (SELECT feature, lo, (hi - lo) / 30 AS width FROM st),
g AS (SELECT vals.feature, vals.v, w.lo, w.width,
             least(greatest(floor((vals.v - w.lo) / w.width) + 1, 1), 30)::INTEGER AS guess
      FROM vals JOIN w USING (feature)),
b AS (SELECT feature, CASE WHEN guess > 1 AND v < lo + (guess - 1) * width THEN guess - 1
                          WHEN guess < 30 AND v >= lo + guess * width THEN guess + 1 ELSE guess END AS bin
      FROM g),
grid AS (SELECT feature, lo, width, unnest(range(1, 31)) AS bin FROM w)
SELECT grid.feature, grid.bin::INTEGER AS bin, grid.lo + (grid.bin - 1) * grid.width AS lo,
       grid.lo + grid.bin * grid.width AS hi, count(b.feature) AS n
FROM grid LEFT JOIN b ON b.feature = grid.feature AND b.bin = grid.bin
GROUP BY grid.feature, grid.bin, grid.lo, grid.width"""
