"""Curation of raw intake records into the clean current tables.

Per student the latest landed version is kept; NaN becomes null; labels
are cleaned. The kept version is checked against validity rules (value
ranges, 0/1 flags, codes known to the code dictionary); an invalid latest
version leaves the student out, since an older version never replaces it.
Curated and rejected rows are written as separate tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import clean_label, nan_to_null, qcol
from tessera.operators.features import sized_join
from tessera.operators.profile import unpivot
from tessera.operators.versions import latest_per_key
from tessera.plans.common import load_roles
from tessera.plans.sql_common import CATEGORICAL_FEATURES
from tessera.sources import FEATURE_COLUMNS, FEATURE_NAMES, materialize, new_location, read_table

# Allowed closed ranges of numeric columns: (column, low, high).
RANGE_RULES: tuple[tuple[str, float, float], ...] = (
    ("previous_qualification_grade", 0.0, 200.0),
    ("admission_grade", 0.0, 200.0),
    ("curricular_units_1st_sem_grade", 0.0, 20.0),
    ("curricular_units_2nd_sem_grade", 0.0, 20.0),
    ("application_order", 0.0, 9.0),
    ("age_at_enrollment", 15.0, 90.0),
)

DOUBLE_FEATURES = tuple(name for name, dtype in FEATURE_COLUMNS if dtype.simpleString() == "double")


def latest_clean(df: DataFrame, labelled: bool) -> DataFrame:
    """Latest version per id with NaN turned into null (and the label cleaned)."""
    latest = latest_per_key(df).withColumns({c: nan_to_null(F.col(c)) for c in DOUBLE_FEATURES})
    if labelled:
        latest = latest.withColumn("target", clean_label(F.col("target")))
    return latest


def rule_violations(latest: DataFrame, codes: DataFrame, coded_columns) -> DataFrame:
    """One row per (id, broken column): (id, column_name, value, ingested_at).

    Range rules are column expressions. Code rules unpivot the coded
    columns and anti-join them with the dictionary, which is broadcast
    once its row count is known to be small.
    """
    parts = []
    for column, low, high in RANGE_RULES:
        v = F.col(column).cast("double")
        parts.append(latest.filter(v.isNotNull() & ((v < low) | (v > high)))
                     .select("id", F.lit(column).alias("column_name"), v.alias("value"), "ingested_at"))
    coded = unpivot(latest.select("id", "ingested_at", *[qcol(c).cast("int").alias(c) for c in coded_columns]),
                    ["id", "ingested_at"], coded_columns, "column_name", "code").filter(F.col("code").isNotNull())
    known = codes.select(F.col("field").alias("__field"), F.col("code").alias("__code"), F.lit(True).alias("__known"))
    checked = sized_join(coded, known, (F.col("column_name") == F.col("__field")) & (F.col("code") == F.col("__code")))
    parts.append(checked.filter(F.col("__known").isNull())
                 .select("id", "column_name", F.col("code").cast("double").alias("value"), "ingested_at"))
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass
class Curated:
    """Where a curation run wrote its tables, and readers for them."""

    curated: DataFrame
    quarantine: DataFrame
    location: str


def curate(spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None) -> Curated:
    """Curate ``enrollments`` or ``applicants`` and write both result tables.

    The quarantine table holds one row per broken rule of a latest
    version; the curated table holds every remaining student's latest
    version with all columns.
    """
    roles = load_roles(spark, data_dir)
    raw = read_table(spark, data_dir, table)
    latest = latest_clean(raw, labelled=(table == "enrollments"))
    location = new_location(spark, f"curated_{table}", out_dir)
    latest = materialize(spark, latest, f"{location}/latest")
    codes = read_table(spark, data_dir, "code_labels")
    violations = materialize(spark, rule_violations(latest, codes, roles.categorical), f"{location}/quarantine")
    kept = latest.join(violations.select("id").distinct(), "id", "left_anti")
    curated = materialize(spark, kept.select(*raw.columns), f"{location}/curated")
    return Curated(curated, violations, location)


def curate_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean current labelled table: one valid latest version per student."""
    return curate(spark, data_dir, "enrollments").curated


def quarantine_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule broken by the latest version of a labelled record."""
    return curate(spark, data_dir, "enrollments").quarantine


def quarantine_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule broken by the latest version of an applicant record; these applicants aren't scored."""
    return curate(spark, data_dir, "applicants").quarantine


def curate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean applicant table summary: id, course, ingested_at and present feature count."""
    cur = curate(spark, data_dir, "applicants").curated
    present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in FEATURE_NAMES])
    return cur.select("id", "course", "ingested_at", present.cast("int").alias("n_present"))


# ---------------------------------------------------------------- equivalent SQL

def _violations_sql(table: str) -> str:
    ranges = "\nUNION ALL\n".join(
        f"SELECT id, '{c}' AS column_name, {c}::DOUBLE AS value, ingested_at FROM latest "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE) AND ({c} < {lo} OR {c} > {hi})"
        for c, lo, hi in RANGE_RULES)
    codes = "\nUNION ALL\n".join(
        f"SELECT id, '{c}' AS column_name, {c}::DOUBLE AS value, ingested_at FROM latest "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT code FROM code_labels WHERE field = '{c}')"
        for c in CATEGORICAL_FEATURES)
    return f"""latest AS (SELECT * FROM {table}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1),
bad AS (
{ranges}
UNION ALL
{codes}
)"""


QUARANTINE_ENROLLMENTS_SQL = f"""WITH {_violations_sql('enrollments')}
SELECT id, column_name, value, ingested_at FROM bad"""

QUARANTINE_APPLICANTS_SQL = f"""WITH {_violations_sql('applicants')}
SELECT id, column_name, value, ingested_at FROM bad"""

CURATE_APPLICANTS_SQL = f"""WITH {_violations_sql('applicants')}
SELECT id, course, ingested_at, (""" + " + ".join(
    f"(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 0 ELSE 1 END)" for c in FEATURE_NAMES) + """)::INTEGER AS n_present
FROM latest WHERE id NOT IN (SELECT id FROM bad)"""
