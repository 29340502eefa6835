"""Shared building blocks of the student-intake jobs.

Every job reads the intake tables from one folder, takes the current
version of each student record and, when it needs an outcome, cleans the
label the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import CLASSES, clean_label, holdout_flag
from tessera.operators.versions import latest_per_key
from tessera.sources import read_table

# How many distinct values a categorical may have before it is encoded.
BINARY_LEVELS = 2


@dataclass(frozen=True)
class Roles:
    """Column roles of the labelled table, in position order."""

    key: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    position: dict

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(sorted(self.numeric + self.categorical, key=self.position.get))


def load_roles(spark: SparkSession, data_dir: str) -> Roles:
    """Read the column-role dictionary (one row per column, a fixed small table)."""
    rows = read_table(spark, data_dir, "feature_roles").orderBy("position").collect()
    by_role: dict[str, list[str]] = {}
    for r in rows:
        by_role.setdefault(r.role, []).append(r.column_name)
    keys = by_role.get("key", ["id"])
    labels = by_role.get("label", ["target"])
    return Roles(key=keys[0], numeric=tuple(by_role.get("numeric", [])),
                 categorical=tuple(by_role.get("categorical", [])), label=labels[0],
                 position={r.column_name: r.position for r in rows})


def current_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every labelled record, label left as stored."""
    return latest_per_key(read_table(spark, data_dir, "enrollments"))


def current_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(read_table(spark, data_dir, "applicants"))


def with_label(df: DataFrame, source: str = "target", name: str = "label") -> DataFrame:
    """Add the cleaned outcome label (null when it matches no class)."""
    return df.withColumn(name, clean_label(F.col(source), CLASSES))


def labelled_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with a cleaned, non-null ``label`` column."""
    return with_label(current_enrollments(spark, data_dir)).filter(F.col("label").isNotNull())


def with_split(df: DataFrame, key: str = "id", seed: int = 42) -> DataFrame:
    """Add ``split``: 'holdout' for about a fifth of keys by MD5, else 'train'."""
    return df.withColumn("split", F.when(holdout_flag(F.col(key), seed), F.lit("holdout"))
                         .otherwise(F.lit("train")))


def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows where every listed column is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        cond = cond & col.isNotNull() & ~F.isnan(col.cast("double"))
    return df.filter(cond)


def truth_by_id(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """(id, truth, extra...) from the latest enrollment row of every student.

    ``truth`` is the cleaned label and may be null.
    """
    cur = current_enrollments(spark, data_dir)
    return cur.select("id", clean_label(F.col("target")).alias("truth"), *extra)
