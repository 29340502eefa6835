"""Distribution shapes: equal-width histograms, Gaussian kernel densities and
box statistics, for any number of numeric columns at once.

Inputs are long (group..., value) rows. Per-group statistics are one row
per group (bounded by the number of columns times classes) and are joined
by broadcast; rows are first collapsed to one per distinct value, so the
density work grows with distinct values times grid points, never with
pairs of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
# Bandwidths beyond which a kernel is left out: it is below 1e-31 of its peak there.
REACH = 12.0


def _group_stats(long_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return long_df.groupBy(*groups).agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("s"))


def equal_width_bin(x, lo, width, bins: int):
    """Bin number 1..bins of x for edges lo + (b − 1)·width; the top bin is closed."""
    guess = F.least(F.greatest(F.floor((x - lo) / width) + 1, F.lit(1)), F.lit(bins)).cast("int")
    lower = lo + (guess - 1) * width
    upper = lo + guess * width
    return F.when((guess > 1) & (x < lower), guess - 1) \
        .when((guess < bins) & (x >= upper), guess + 1).otherwise(guess)


def histogram(long_df: DataFrame, bins: int = 30, groups: Sequence[str] = ("feature",)) -> DataFrame:
    """Equal-width counts from min to max: (groups..., bin, lo, hi, n), empty bins as 0.

    A constant column is widened by 0.5 each way. Counts per group sum to
    its number of values; a group without values has no rows.
    """
    g = list(groups)
    stats = _group_stats(long_df, g).select(
        *g, F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("__lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("__hi"))
    stats = stats.withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    binned = long_df.join(F.broadcast(stats), g) \
        .withColumn("bin", equal_width_bin(F.col("value"), F.col("__lo"), F.col("__w"), bins))
    counts = binned.groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*g, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*g, "bin"], "left").select(
        *g, "bin", (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lo"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def _kde(weighted: DataFrame, stats: DataFrame, groups: Sequence[str], points: int) -> DataFrame:
    """Sum Gaussian kernels of (groups..., value, c) rows over each group's grid.

    ``stats`` holds per group n, h, and the grid ends x0 and x1. A value
    counts at the grid points within :data:`REACH` bandwidths of it, whose
    number falls as the table grows; points that no value reaches get 0.
    """
    g = list(groups)
    step = (F.col("x1") - F.col("x0")) / (points - 1)
    stats = stats.select(*g, "n", "h", "x0", step.alias("__step"))
    place = (F.col("value") - F.col("x0")) / F.col("__step") + 1
    reach = F.lit(REACH) * F.col("h") / F.col("__step")
    joined = weighted.join(F.broadcast(stats), g) \
        .withColumn("__from", F.greatest(F.lit(1), F.ceil(place - reach).cast("int"))) \
        .withColumn("__to", F.least(F.lit(points), F.floor(place + reach).cast("int"))).filter("__from <= __to")
    x = F.col("x0") + (F.col("point") - 1) * F.col("__step")
    z = (x - F.col("value")) / F.col("h")
    near = joined.select(*g, "value", "c", "h", "x0", "__step", F.explode(F.sequence("__from", "__to")).alias("point"))
    sums = near.select(*g, "point", (F.col("c") * F.exp(-0.5 * z * z)).alias("__k")).groupBy(*g, "point").agg(F.sum("__k").alias("__sum"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    density = F.coalesce(F.col("__sum"), F.lit(0.0)) * INV_SQRT_2PI / (F.col("n") * F.col("h"))
    return grid.join(sums, [*g, "point"], "left").select(*g, "point", x.alias("x"), density.alias("density"), "n")


def _bandwidth_stats(long_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    stats = _group_stats(long_df, groups).filter((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
    return stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))


def density(long_df: DataFrame, points: int = 200, groups: Sequence[str] = ("feature",),
            histogram_bins: int = 30) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth h = s · n^(−1/5) on ``points`` points from min to max.

    Output: (groups..., point, x, density, scaled_count), where
    scaled_count = density × n × (max − min) / ``histogram_bins`` overlays
    a histogram. Groups with fewer than two values or zero spread are left out.
    """
    g = list(groups)
    stats = _bandwidth_stats(long_df, g).select(*g, "n", "h", F.col("lo").alias("x0"), F.col("hi").alias("x1"))
    weighted = long_df.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("c"))
    kde = _kde(weighted, stats, g, points)
    width = stats.select(*g, ((F.col("x1") - F.col("x0")) / histogram_bins).alias("__bw"))
    return kde.join(F.broadcast(width), g).select(
        *g, F.col("point").cast("int"), "x", "density",
        (F.col("density") * F.col("n") * F.col("__bw")).alias("scaled_count"))


def binned_density(long_df: DataFrame, points: int = 200, fine_bins: int = 1000,
                   groups: Sequence[str] = ("feature",), histogram_bins: int = 30) -> DataFrame:
    """:func:`density` from pre-binned values: each value is replaced by the
    centre of its bin among ``fine_bins`` equal-width bins, so at most
    ``fine_bins`` distinct values per group reach the kernel sum. The
    bandwidth stays that of the original values; the error at any point is
    at most 0.242 × (w/2) / h² for bin width w.
    """
    g = list(groups)
    stats = _bandwidth_stats(long_df, g).select(*g, "n", "h", F.col("lo").alias("x0"), F.col("hi").alias("x1"))
    fine = stats.select(*g, "x0", ((F.col("x1") - F.col("x0")) / fine_bins).alias("__fw"))
    binned = long_df.join(F.broadcast(fine), g) \
        .withColumn("__b", equal_width_bin(F.col("value"), F.col("x0"), F.col("__fw"), fine_bins))
    centres = binned.groupBy(*g, "__b", "x0", "__fw").agg(F.count(F.lit(1)).alias("c")) \
        .select(*g, (F.col("x0") + (F.col("__b") - 0.5) * F.col("__fw")).alias("value"), "c")
    kde = _kde(centres, stats, g, points)
    width = stats.select(*g, ((F.col("x1") - F.col("x0")) / histogram_bins).alias("__bw"))
    return kde.join(F.broadcast(width), g).select(
        *g, F.col("point").cast("int"), "x", "density",
        (F.col("density") * F.col("n") * F.col("__bw")).alias("scaled_count"))


def box_stats(long_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Quartiles and whiskers per group: (groups..., q1, median, q3, whisker_lo, whisker_hi).

    Whiskers end at the most extreme observed values within 1.5 × IQR of
    the quartiles.
    """
    g = list(groups)
    q = exact_quantiles(long_df, g, "value", [0.25, 0.5, 0.75]).select(
        *g, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    distinct_values = long_df.select(*g, "value").distinct()
    fences = q.withColumn("__lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("__uf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    whiskers = distinct_values.join(F.broadcast(fences.select(*g, "__lf", "__uf")), g).groupBy(*g).agg(
        F.min(F.when(F.col("value") >= F.col("__lf"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("__uf"), F.col("value"))).alias("whisker_hi"))
    return q.join(whiskers, g)


def class_distribution(long_df: DataFrame, groups: Sequence[str], points: int = 100,
                       reach: float = 2.0) -> DataFrame:
    """Violin data per group: KDE on ``points`` points from min − reach·h to
    max + reach·h, with the group's box statistics repeated on each row."""
    g = list(groups)
    stats = _bandwidth_stats(long_df, g)
    stats = stats.select(*g, "n", "h", (F.col("lo") - reach * F.col("h")).alias("x0"),
                         (F.col("hi") + reach * F.col("h")).alias("x1"))
    weighted = long_df.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("c"))
    kde = _kde(weighted, stats, g, points).drop("n")
    return kde.join(box_stats(long_df, g), g).select(
        *g, F.col("point").cast("int"), "x", "density", "q1", "median", "q3", "whisker_lo", "whisker_hi")
