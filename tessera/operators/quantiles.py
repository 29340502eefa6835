"""Exact quantiles that never gather raw rows into one buffer.

Values are first counted per distinct value (a partial aggregation that
collapses repeats map-side), then a running count over each group's
sorted distinct values finds the order statistics. The running count is
split into value-range buckets, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import running_sums


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], prefix: str = "q") -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For probability p over n values the position is p × (n − 1), counted
    from 0. Nulls must already be removed. Returns ``group_cols`` plus one
    column ``{prefix}{i}`` per probability.
    """
    groups = list(group_cols)
    counts = long_df.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_sums(counts, groups, value_col, {"__cum": "__c"}, totals={"__n": "__c"})
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        aggs.append(F.min(F.when(F.col("__cum") > F.floor(pos), F.col(value_col))).alias(f"__lo{i}"))
        aggs.append(F.min(F.when(F.col("__cum") > F.ceil(pos), F.col(value_col))).alias(f"__hi{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"__fr{i}"))
    picked = ranked.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups]
    for i in range(len(probs)):
        lo, hi, fr = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__fr{i}")
        out.append(F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo)).alias(f"{prefix}{i}"))
    return picked.select(*out)
