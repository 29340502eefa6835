"""Scores turned into the probabilities that known outcomes bear out."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import nan_to_null, qcol


def fit_curves(scored: DataFrame, group: str, score: str, outcome: str) -> dict[str, IsotonicRegressionModel]:
    """For each group, the non-decreasing curve over ``score`` that is closest to ``outcome`` (0 or 1).

    Rows without a score or an outcome are ignored; a group without any other
    has no curve. Rows are counted per distinct score first. ``group`` should
    have few values, as each is fitted on its own.
    """
    known = scored.select(qcol(group).alias("group"), nan_to_null(qcol(score)).alias("score"), qcol(outcome).cast("double").alias("outcome")).dropna()
    counts = known.groupBy("group", "score").agg(F.avg("outcome").alias("share"), F.count("*").cast("double").alias("rows")).persist()
    fit = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit
    curves = {row.group: fit(counts.filter(F.col("group") == row.group)) for row in counts.select("group").distinct().orderBy("group").collect()}
    counts.unpersist()
    return curves


def curve_table(df: DataFrame, curves: dict[str, IsotonicRegressionModel], group: str, score: str, name: str) -> DataFrame:
    """The corners of each curve; between them it is a straight line, beyond them level."""
    rows = [(key, float(x), float(y)) for key, curve in curves.items() for x, y in zip(curve.boundaries, curve.predictions)]
    return df.sparkSession.createDataFrame(rows, f"`{group}` string, `{score}` double, `{name}` double")


def calibrate(df: DataFrame, curves: dict[str, IsotonicRegressionModel], group: str, score: str, name: str) -> DataFrame:
    """``df`` with each row's probability in ``name``; null without a score or a curve. ``df`` is read once per curve."""
    rows = df.withColumn("__score", nan_to_null(qcol(score)))
    fitted = F.coalesce(F.col("__score").isNotNull() & qcol(group).isin(list(curves)), F.lit(False))
    parts = [rows.filter(~fitted).withColumn(name, F.lit(None).cast("double"))]
    for key, curve in curves.items():
        curve = curve.copy().setFeaturesCol("__score").setPredictionCol(name)
        parts.append(curve.transform(rows.filter(fitted & (qcol(group) == key))))
    return reduce(DataFrame.unionByName, parts).drop("__score")
