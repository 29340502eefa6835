"""Every version of each labelled record, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.sources import ENROLLMENTS_SCHEMA, materialize, new_location, read_table


def version_history(df: DataFrame, key: str = "id", version: str = "ingested_at") -> DataFrame:
    """``df`` with one row per key and version, its validity period and what it changed.

    ``valid_from`` is the version's time and ``valid_to`` the next one's, null
    for the latest. ``changed_columns`` names the columns that differ from the
    version before, in column order; it is empty for a first version. Null
    equals null and NaN equals NaN. Copies collapse before the shuffle; of
    differing rows with one key and time the least is taken, so the order in
    which rows are read doesn't matter.
    """
    others = [c for c in df.columns if c not in (key, version)]
    versions = df.groupBy(qcol(key), qcol(version)).agg(F.min(F.struct(*[qcol(c) for c in others])).alias("__row"))
    in_time = Window.partitionBy(qcol(key)).orderBy(qcol(version))
    before = F.col("__before")
    changed = F.array_compact(F.array(*[
        F.when(~F.col("__row").getField(c).eqNullSafe(before.getField(c)), F.lit(c)) for c in others]))
    return versions.withColumn("__before", F.lag("__row").over(in_time)) \
        .withColumn("valid_to", F.lead(qcol(version)).over(in_time)) \
        .select(qcol(key), qcol(version).alias("valid_from"), "valid_to",
                F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
                *[F.col("__row").getField(c).alias(c) for c in others])


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods and changes of every labelled record's versions.

    The records that were current at a moment are the rows with ``valid_from``
    at or before it and ``valid_to`` after it or null. The table with all
    record columns is written to the shared folder, so a study can be rerun as
    of a date.
    """
    history = materialize(spark, version_history(read_table(spark, data_dir, "enrollments")),
                          new_location(spark, "enrollment_history"))
    return history.select("id", "valid_from", "valid_to", "changed_columns")


# ---------------------------------------------------------------- equivalent SQL

ENROLLMENT_HISTORY_SQL = """WITH versions AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (PARTITION BY id, ingested_at) = 1
)
SELECT id, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       CASE WHEN lag(ingested_at) OVER w IS NULL THEN [] ELSE list_filter([
""" + ",\n".join(f"         CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                for c in ENROLLMENTS_SCHEMA.names if c not in ("id", "ingested_at")) + """
       ], lambda name: name IS NOT NULL) END AS changed_columns
FROM versions WINDOW w AS (PARTITION BY id ORDER BY ingested_at)"""
