"""Record versions: pick the current row of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import qcol


def latest_per_key(df: DataFrame, key: str | Sequence[str] = "id",
                   version: str = "ingested_at", earliest: bool = False) -> DataFrame:
    """Keep one row per key: the one with the greatest (or smallest) version.

    Rows equal in key and version are exact copies, so any of them may be
    kept. The ``row_number() == 1`` filter lets Spark insert a partial
    group limit before the shuffle, so each map task forwards at most one
    row per key even when a key is very hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = qcol(version).asc() if earliest else qcol(version).desc()
    w = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(order)
    return df.withColumn("__version_rank", F.row_number().over(w)) \
        .filter(F.col("__version_rank") == 1).drop("__version_rank")
