"""Running sums in value order within groups, spread over many tasks.

A window ordered inside a group sends the whole group to one task. Here
each group's rows are cut into range buckets at approximate quantiles of
the ordering value; per-bucket totals (a few rows per group) give every
bucket its offset, and the running sum inside a bucket is a window over
(group, bucket). Equal values always share a bucket, so the result equals
the one-window form exactly; only the task sizes change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.sources import materialize, new_location

# Range buckets per group: the largest task holds about 1/BUCKETS of the
# group's rows.
BUCKETS = 128
BUCKET_COL = "__bucket"


def with_range_buckets(df: DataFrame, groups: Sequence[str], order_col: str, descending: bool = False,
                       buckets: int = BUCKETS) -> DataFrame:
    """Add ``__bucket``: the rank of the row's value range within its group,
    increasing in the sort order (highest values first when ``descending``)."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*[qcol(g) for g in groups]).agg(
        F.percentile_approx(qcol(order_col), probs, 20 * buckets).alias("__edges"))
    below = F.size(F.filter(F.col("__edges"), lambda e: e < qcol(order_col)))
    bucket = (F.lit(buckets - 1) - below) if descending else below
    return df.join(edges, list(groups)).withColumn(BUCKET_COL, bucket.cast("int")).drop("__edges")


def running_sums(df: DataFrame, groups: Sequence[str], order_col: str, sums: Mapping[str, str],
                 descending: bool = False, totals: Mapping[str, str] | None = None,
                 buckets: int = BUCKETS, keep_bucket: bool = False) -> DataFrame:
    """Add, per ``out: col`` of ``sums``, the sum of ``col`` over the rows of
    the group up to and including this one in ``order_col`` order, and per
    ``out: col`` of ``totals`` the group's total of ``col``.

    Rows with equal ``order_col`` values must not repeat within a group
    (count per distinct value first), so the order is total. Group keys
    join by equality: give null group keys a value first. ``keep_bucket``
    leaves ``__bucket`` in the result for further work in order.
    """
    groups = list(groups)
    totals = dict(totals or {})
    cols = sorted(set(sums.values()) | set(totals.values()))
    bucketed = with_range_buckets(df, groups, order_col, descending, buckets)
    per_bucket = bucketed.groupBy(*groups, BUCKET_COL).agg(*[F.sum(qcol(c)).alias(f"__b_{c}") for c in cols])
    upto = Window.partitionBy(*groups).orderBy(BUCKET_COL) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups, BUCKET_COL,
        *[(F.sum(f"__b_{c}").over(upto) - F.col(f"__b_{c}")).alias(f"__before_{c}") for c in cols],
        *[F.sum(f"__b_{c}").over(whole).alias(f"__total_{c}") for c in cols])
    order = qcol(order_col).desc() if descending else qcol(order_col).asc()
    inside = Window.partitionBy(*groups, BUCKET_COL).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(offsets, [*groups, BUCKET_COL])
    out = out.select(*[qcol(c) for c in bucketed.columns],
                     *[(F.col(f"__before_{c}") + F.sum(qcol(c)).over(inside)).alias(name)
                       for name, c in sums.items()],
                     *[F.col(f"__total_{c}").alias(name) for name, c in totals.items()])
    return out if keep_bucket else out.drop(BUCKET_COL)


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add each row's number from 1 in the given order, whatever its length.

    Rows are sorted in ranges, and each range starts after those before it.
    The sorted rows are written to the shared folder, so that they are dealt
    out once.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    dealt = materialize(spark, dealt, new_location(spark, "numbered"))
    # Spark numbers rows from 0 in each partition, whose own number stands above the lowest 33 bits.
    part, inside = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    sizes = dealt.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__before"))
    return dealt.join(F.broadcast(starts), part == F.col("__part")) \
        .select(*[qcol(c) for c in df.columns], (F.col("__before") + inside + 1).alias(name))
