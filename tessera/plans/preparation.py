"""Feature-preparation jobs: feature tables, scaling, encoding, label indexing and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import CLASSES
from tessera.operators import features as FT
from tessera.plans.sql_common import CLEAN_LABEL, CURRENT_CTE, LABELLED_CTE, NUMERIC_FEATURES
from tessera.plans.common import (
    current_enrollments,
    labelled_enrollments,
    load_roles,
    with_label,
    with_split,
)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, the role-numeric features in position order, and the cleaned label."""
    roles = load_roles(spark, data_dir)
    cur = with_label(current_enrollments(spark, data_dir))
    return cur.select("id", *roles.numeric, "label")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the programme code by its three outcome rates learned from labelled rows."""
    cur = with_label(current_enrollments(spark, data_dir)).select("id", "course", "label")
    model = FT.fit_target_encoder(cur.filter(F.col("label").isNotNull()), ["course"], "label", CLASSES)
    out = model.transform(cur, lower=True)
    return out.select("id", "course", "course_dropout", "course_enrolled", "course_graduate")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of admission grade and age at enrollment (population std)."""
    cols = ["admission_grade", "age_at_enrollment"]
    cur = current_enrollments(spark, data_dir).select("id", *cols)
    return FT.standardize(cur, cols).select("id", *[F.col(c).cast("double").alias(c) for c in cols])


def index_labels_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome classes numbered in the order they first appear by submission time."""
    lab = labelled_enrollments(spark, data_dir)
    return FT.index_labels_first_seen(lab, "label", ["submitted_at", "id"])


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome classes numbered in sorted order, with their row counts."""
    return FT.index_labels(labelled_enrollments(spark, data_dir), "label")


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per outcome class for each labelled record."""
    lab = labelled_enrollments(spark, data_dir).select("id", "label")
    return FT.binarize_labels(lab, "label", CLASSES).drop("label")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, repeatable 80/20 split of labelled records by key."""
    return with_split(labelled_enrollments(spark, data_dir).select("id")).select("id", "split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights that balance the outcomes in the training split."""
    train = with_split(labelled_enrollments(spark, data_dir).select("id", "label")) \
        .filter(F.col("split") == "train")
    return FT.class_weights(train, "label")


# ---------------------------------------------------------------- equivalent SQL

TARGET_ENCODE_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT id, course, {CLEAN_LABEL} AS label FROM cur),
rates AS (
  SELECT course, avg(CASE WHEN label = 'Dropout' THEN 1.0 ELSE 0.0 END) AS course_dropout,
         avg(CASE WHEN label = 'Enrolled' THEN 1.0 ELSE 0.0 END) AS course_enrolled,
         avg(CASE WHEN label = 'Graduate' THEN 1.0 ELSE 0.0 END) AS course_graduate
  FROM c WHERE label IS NOT NULL AND course IS NOT NULL GROUP BY course
)
SELECT c.id, c.course, r.course_dropout, r.course_enrolled, r.course_graduate
FROM c LEFT JOIN rates r ON r.course = c.course"""

STANDARDIZE_SQL = f"""WITH {CURRENT_CTE},
v AS (SELECT id, CASE WHEN isnan(admission_grade) THEN NULL ELSE admission_grade END AS a,
             age_at_enrollment::DOUBLE AS g FROM cur),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(g) AS mg, stddev_pop(g) AS sg FROM v)
SELECT id,
       CASE WHEN a IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END AS admission_grade,
       CASE WHEN g IS NULL THEN NULL WHEN sg = 0 THEN 0.0 ELSE (g - mg) / sg END AS age_at_enrollment
FROM v, s"""

INDEX_LABELS_SQL = f"""WITH {LABELLED_CTE}
SELECT label AS class, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_index, count(*) AS n
FROM lab GROUP BY label"""

INDEX_LABELS_FIRST_SEEN_SQL = f"""WITH {LABELLED_CTE},
firsts AS (SELECT label, arg_min(id, (submitted_at, id)) AS first_seen_id, min((submitted_at, id)) AS k
           FROM lab GROUP BY label)
SELECT label AS class, (row_number() OVER (ORDER BY k) - 1)::INTEGER AS class_index, first_seen_id FROM firsts"""

BINARIZE_LABELS_SQL = f"""WITH {LABELLED_CTE}
SELECT id, (label = 'Dropout')::INTEGER AS is_dropout, (label = 'Enrolled')::INTEGER AS is_enrolled,
       (label = 'Graduate')::INTEGER AS is_graduate
FROM lab"""

HOLDOUT_SPLIT_SQL = f"""WITH {LABELLED_CTE}
SELECT id, CASE WHEN md5('42:' || CAST(id AS VARCHAR)) < '33333333' THEN 'holdout' ELSE 'train' END AS split
FROM lab"""

BALANCED_WEIGHTS_SQL = f"""WITH {LABELLED_CTE},
tr AS (SELECT label FROM lab WHERE md5('42:' || CAST(id AS VARCHAR)) >= '33333333'),
c AS (SELECT label AS class, count(*) AS n FROM tr GROUP BY label)
SELECT class, n, (SELECT count(*) FROM tr) / ((SELECT count(*) FROM c) * n) AS weight FROM c"""

SELECT_FEATURES_SQL = f"""WITH {CURRENT_CTE}
SELECT id, {", ".join(NUMERIC_FEATURES)}, {CLEAN_LABEL} AS label FROM cur"""
