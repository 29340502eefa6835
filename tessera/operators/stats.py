"""Association statistics: correlation, variance inflation, ANOVA and
point-biserial correlation, and the feature ranking built on them.

All features are answered in one aggregation pass where possible;
p-values are evaluated in the JVM on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import nan_to_null, qcol, regularized_beta
from tessera.operators.matrix import Moments, moments, variance_inflation


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over its pairwise complete rows.

    Each task multiplies whole batches of centred values, with zeros for
    missing ones, and hands on one small row per pair: its count, sums,
    products and the range of one column where the other is present. r is
    null for a column that is constant there or fewer than two rows, and 1 on
    the diagonal when defined. Output: (feature_a, feature_b, r).
    """
    cols, p = list(cols), len(cols)
    x = [nan_to_null(qcol(c).cast("double")) for c in cols]
    means = df.agg(*[F.avg(c) for c in x]).first()
    values = df.select(*[(c - F.lit(float(m or 0.0))).alias(f"c{i}") for i, (c, m) in enumerate(zip(x, means))])
    names = ["n", "x", "xx", "xy", "lo", "hi"]

    def products(batches):
        total = np.zeros((4, p, p))
        low, high = np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)
            there = ~np.isnan(rows)
            filled, mask = np.where(there, rows, 0.0), there.astype(float)
            total += np.stack([mask.T @ mask, filled.T @ mask, (filled ** 2).T @ mask, filled.T @ filled])
            for j in range(p):  # each column where column j is present
                beside = rows[there[:, j]]
                if len(beside):
                    low[:, j] = np.fmin(low[:, j], np.fmin.reduce(beside))
                    high[:, j] = np.fmax(high[:, j], np.fmax.reduce(beside))
        i, j = np.divmod(np.arange(p * p), p)
        columns = [pa.array(i), pa.array(j), *(pa.array(t.ravel()) for t in (*total, low, high))]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", *names])

    parts = values.mapInArrow(products, "i bigint, j bigint, " + ", ".join(f"{n} double" for n in names))
    sums = parts.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names[:4]], F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    other = sums.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("x").alias("y"), F.col("xx").alias("yy"),
                        F.col("lo").alias("y_lo"), F.col("hi").alias("y_hi"))
    both = sums.join(other, ["i", "j"])
    n = F.col("n")
    spread = (F.col("xx") - F.col("x") ** 2 / n) * (F.col("yy") - F.col("y") ** 2 / n)
    raw = F.try_divide(F.col("xy") - F.col("x") * F.col("y") / n, F.sqrt(spread))
    ok = (n >= 2) & (F.col("lo") < F.col("hi")) & (F.col("y_lo") < F.col("y_hi"))
    r = F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(ok, F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
    label = F.array(*[F.lit(c) for c in cols])
    return both.select(label[F.col("i")].alias("feature_a"), label[F.col("j")].alias("feature_b"), r.alias("r"))


def correlation_pairs(corr: DataFrame, order: Sequence[str]) -> DataFrame:
    """Each unordered pair once: rows where feature_a comes after feature_b in ``order``."""
    spark = corr.sparkSession
    pos = spark.createDataFrame(list(enumerate(order)), "pos int, feature string")
    a = pos.select(F.col("feature").alias("feature_a"), F.col("pos").alias("pa"))
    b = pos.select(F.col("feature").alias("feature_b"), F.col("pos").alias("pb"))
    return corr.join(F.broadcast(a), "feature_a").join(F.broadcast(b), "feature_b") \
        .filter(F.col("pa") > F.col("pb")).select("feature_a", "feature_b", "r")


def vif(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Centred variance inflation of each column over complete rows: (feature, vif).

    +inf for a column in the span of the others, null for a constant one.
    """
    return vif_table(spark, moments(df, cols))


def vif_table(spark: SparkSession, m: Moments) -> DataFrame:
    """(feature, vif) from a complete-row summary."""
    values = variance_inflation(m)
    rows = [(c, None if v != v else float(v)) for c, v in zip(m.names, values)]
    return spark.createDataFrame(rows, "feature string, vif double")


def anova_f(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """One-way ANOVA of each column across label groups: (feature, n, f, p_value).

    Per (feature, class) counts, means and population variances come from
    one aggregation; F and its p-value from a second over those few rows.
    F and p are null when the within-group sum of squares is 0 or fewer
    than two classes are present.
    """
    from tessera.operators.profile import to_long, with_all_features
    long_df = to_long(df.filter(qcol(label).isNotNull()), cols, ids=[label])
    groups = long_df.groupBy("feature", qcol(label).alias("__class")).agg(
        F.count("value").alias("nk"), F.avg("value").alias("mk"),
        F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.var_pop("value")).alias("vk"))
    w = Window.partitionBy("feature")
    grand = F.sum(F.col("nk") * F.col("mk")).over(w) / F.sum("nk").over(w)
    terms = groups.withColumn("__grand", grand)
    per = terms.groupBy("feature").agg(
        F.sum("nk").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("nk") * F.pow(F.col("mk") - F.col("__grand"), 2)).alias("ssb"),
        F.sum(F.col("nk") * F.col("vk")).alias("ssw"))
    d1 = F.col("k") - 1
    d2 = F.col("n") - F.col("k")
    ok = (F.col("ssw") > 0) & (F.col("k") >= 2) & (d2 > 0)
    f = F.when(ok, (F.col("ssb") / d1) / (F.col("ssw") / d2))
    out = per.withColumn("f", f)
    p = F.when(F.col("f").isNotNull(), regularized_beta(d2 / (d2 + d1 * F.col("f")), d2 / 2.0, d1 / 2.0))
    return with_all_features(out.select("feature", F.col("n").cast("bigint"), "f", p.alias("p_value")), cols)


def point_biserial(df: DataFrame, cols: Sequence[str], index_col: str) -> DataFrame:
    """Pearson r of each (binary) column with a numeric class index: (feature, n, r, p_value).

    Rows with a null index are ignored, and per feature rows with a null
    value. p = I(1 − r²; (n − 2)/2, 1/2). r and p are null for a constant
    column or fewer than three rows.
    """
    from tessera.operators.profile import to_long, with_all_features
    long_df = to_long(df.filter(qcol(index_col).isNotNull()), cols, ids=[index_col])
    y = qcol(index_col).cast("double")
    agg = long_df.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("value", y).alias("c"),
        F.when(F.min("value") < F.max("value"), F.var_pop("value")).alias("vx"),
        F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("vy"))
    ok = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(ok, F.least(F.greatest(F.try_divide(F.col("c"), F.sqrt(F.col("vx") * F.col("vy"))),
                                      F.lit(-1.0)), F.lit(1.0)))
    out = agg.withColumn("r", r)
    p = F.when(F.col("r").isNotNull(),
               regularized_beta(1 - F.col("r") * F.col("r"), (F.col("n") - 2) / 2.0, F.lit(0.5)))
    return with_all_features(out.select("feature", F.col("n").cast("bigint"), "r", p.alias("p_value")), cols)


def rank_features(anova: DataFrame, biserial: DataFrame) -> DataFrame:
    """Combine ANOVA and point-biserial scores and rank within each method.

    anova ranks by F descending, point_biserial by |r| descending; nulls
    last, ties by feature name. Output: (feature, method, score, p_value, rank).
    """
    a = anova.select("feature", F.lit("anova").alias("method"), F.col("f").alias("score"), "p_value",
                     F.col("f").alias("__key"))
    b = biserial.select("feature", F.lit("point_biserial").alias("method"), F.col("r").alias("score"),
                        "p_value", F.abs("r").alias("__key"))
    w = Window.partitionBy("method").orderBy(F.col("__key").desc_nulls_last(), F.col("feature"))
    return a.unionByName(b).withColumn("rank", F.row_number().over(w).cast("int")).drop("__key")


def top_features(scores: DataFrame, by: str, k: int | None = None, exclude_substrings: Sequence[str] = (),
                 name_col: str = "feature") -> DataFrame:
    """Sort a score table by ``by`` descending (ties by name), optionally
    dropping names containing any substring and keeping the first ``k``.

    Adds ``position`` from 1.
    """
    kept = scores
    for s in exclude_substrings:
        kept = kept.filter(~F.col(name_col).contains(s))
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col(name_col))
    ranked = kept.withColumn("position", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col("position") <= k)
    return ranked
