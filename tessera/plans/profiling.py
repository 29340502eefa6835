"""Profiling jobs over the intake tables: shapes, types, missing cells,
distinct values, counts, crosstabs and summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import CLASSES
from tessera.operators import profile as P
from tessera.plans.common import (
    BINARY_LEVELS,
    current_applicants,
    current_enrollments,
    labelled_enrollments,
    load_roles,
    with_label,
)
from tessera.plans.sql_common import (
    CATEGORICAL_FEATURES,
    CLEAN_LABEL,
    CURRENT_CTE,
    LABELLED_CTE,
    NUMERIC_FEATURES,
    union_per_column,
)
from tessera.sources import ENROLLMENTS_SCHEMA, INTAKE_TABLES, read_stored, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every intake table as stored, copies included."""
    return _union([P.table_shape(read_stored(spark, data_dir, t), t) for t in INTAKE_TABLES])


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and SQL type of every stored column of every intake table."""
    rows = []
    for t in INTAKE_TABLES:
        rows.extend(P.schema_rows(read_stored(spark, data_dir, t).schema, t))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the labelled table whose stored type is numeric, whatever their role."""
    return P.select_numeric(spark, read_stored(spark, data_dir, "enrollments"))


def profile_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw labelled table: type, row count, missing cells, distinct values."""
    raw = read_table(spark, data_dir, "enrollments")
    types = P.column_types(spark, raw)
    miss = P.missing_counts(raw, with_rows=True)
    distinct = P.distinct_counts(raw)
    return types.join(miss, "column_name").join(distinct, "column_name") \
        .select("position", "column_name", "data_type", "n_rows", "n_missing", "n_distinct")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the current labelled records, and in total."""
    return P.missing_counts(current_enrollments(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing values of each feature and whether it is binary."""
    roles = load_roles(spark, data_dir)
    cur = current_enrollments(spark, data_dir)
    counts = P.distinct_counts(cur, roles.features)
    role_rows = [(c, "numeric" if c in roles.numeric else "categorical") for c in roles.features]
    role_df = spark.createDataFrame(role_rows, "column_name string, role string")
    return counts.join(role_df, "column_name").select(
        "column_name", "role", "n_distinct", (F.col("n_distinct") <= BINARY_LEVELS).alias("is_binary"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per programme code, largest first."""
    return P.value_counts(current_enrollments(spark, data_dir), "course") \
        .select("course", "n", F.col("rank").cast("int"))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome against debtor status, empty cells included."""
    cur = with_label(current_enrollments(spark, data_dir))
    return P.crosstab(cur, "label", "debtor", row_name="target")


def crosstab_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each outcome, the share of students with and without a scholarship."""
    cur = with_label(current_enrollments(spark, data_dir))
    return P.crosstab_normalized(cur, "label", "scholarship_holder", row_name="target")


def multilevel_categoricals(df: DataFrame, categorical) -> list[str]:
    """Categoricals with more than two distinct non-null values in ``df``."""
    counts = {r.column_name: r.n_distinct for r in P.distinct_counts(df, list(categorical)).collect()}
    return [c for c in categorical if counts.get(c, 0) > BINARY_LEVELS]


def class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(outcome | category) for every categorical with more than two levels."""
    roles = load_roles(spark, data_dir)
    lab = labelled_enrollments(spark, data_dir).select("label", *roles.categorical)
    feats = multilevel_categoricals(lab, roles.categorical)
    return P.class_rates(lab, feats, "label", CLASSES)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of each numeric feature."""
    roles = load_roles(spark, data_dir)
    return P.describe(current_enrollments(spark, data_dir), roles.numeric)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles, for very large tables."""
    roles = load_roles(spark, data_dir)
    return P.approx_describe(current_enrollments(spark, data_dir), roles.numeric)


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five current records with the smallest ids."""
    cur = current_enrollments(spark, data_dir).select("id", "course", "target", "ingested_at")
    return P.head(cur, "id", 5)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column of the raw labelled and applicant tables."""
    parts = []
    for t in ("enrollments", "applicants"):
        est = P.approx_distinct_counts(read_table(spark, data_dir, t))
        parts.append(est.select(F.lit(t).alias("table_name"), "column_name", "n_distinct_approx"))
    return _union(parts)


def applicant_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and missing share of each numeric feature, enrolled against applicants."""
    roles = load_roles(spark, data_dir)
    sides = []
    for name, df in (("enrolled", current_enrollments(spark, data_dir)),
                     ("applicants", current_applicants(spark, data_dir))):
        long_df = P.to_long(df, roles.numeric, drop_missing=False)
        sides.append(long_df.groupBy("feature").agg(
            F.count("value").alias(f"n_{name}"), F.avg("value").alias(f"mean_{name}"),
            (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias(f"missing_share_{name}")))
    enrolled, applicants = sides
    return enrolled.join(applicants, "feature", "full").select(
        "feature", "n_enrolled", "mean_enrolled", "missing_share_enrolled",
        "n_applicants", "mean_applicants", "missing_share_applicants",
        (F.col("mean_applicants") - F.col("mean_enrolled")).alias("mean_diff"))


def dropout_rate_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome shares per programme, named from the code dictionary."""
    lab = labelled_enrollments(spark, data_dir).filter(F.col("course").isNotNull())
    per_course = lab.groupBy("course").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("label") == c).alias(f"__{c}") for c in CLASSES])
    names = read_table(spark, data_dir, "code_labels").filter(F.col("field") == "course") \
        .select(F.col("code").alias("course"), F.col("label").alias("course_label"))
    return per_course.join(names, "course", "left").select(
        "course", "course_label", "n",
        *[(F.col(f"__{c}") / F.col("n")).alias(f"{c.lower()}_rate") for c in CLASSES])


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome as an ordered category: exact matches keep their level, others become null."""
    from tessera.operators.features import order_categories as order
    cur = current_enrollments(spark, data_dir).select("id", "target")
    return order(cur, "target", CLASSES, level_col="level", position_col="level_position")


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable names for coded marital status and gender."""
    from tessera.operators.features import decode_categories as decode
    cur = current_enrollments(spark, data_dir).select("id", "marital_status", "gender")
    codes = read_table(spark, data_dir, "code_labels")
    out = decode(cur, codes, {"marital_status": "marital_label", "gender": "gender_label"})
    return out.select("id", "marital_status", "marital_label", "gender", "gender_label")


__all__ = [
    "applicant_shift", "approx_cardinality", "approx_describe", "cardinality", "class_rates",
    "column_types", "crosstab", "crosstab_normalized", "decode_categories", "describe",
    "dropout_rate_by_course", "head", "missing_counts", "order_categories", "profile_intake",
    "select_numeric", "table_shape", "value_counts",
]


# ---------------------------------------------------------------- equivalent SQL


def _missing_expr(field) -> str:
    if field.dataType.simpleString() == "double":
        return f"count(*) FILTER (WHERE {field.name} IS NULL OR isnan({field.name}))"
    return f"count(*) FILTER (WHERE {field.name} IS NULL)"


TABLE_SHAPE_SQL = union_per_column(
    "SELECT '{c}' AS table_name, (SELECT count(*) FROM {c}) AS n_rows, "
    "(SELECT count(*) FROM information_schema.columns WHERE table_name = '{c}')::INTEGER AS n_columns", INTAKE_TABLES)

MISSING_COUNTS_SQL = "WITH " + CURRENT_CTE + ",\nm AS (SELECT " + ", ".join(
    f"{_missing_expr(f)} AS {f.name}" for f in ENROLLMENTS_SCHEMA.fields) + " FROM cur),\nper AS (\n" + union_per_column(
    "SELECT '{c}' AS column_name, {c} AS n_missing FROM m", [f.name for f in ENROLLMENTS_SCHEMA.fields]) + \
    "\n)\nSELECT column_name, n_missing, sum(n_missing) OVER () AS total_missing FROM per"

VALUE_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT course, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, course)::INTEGER AS rank
FROM cur WHERE course IS NOT NULL GROUP BY course"""

CROSSTAB_SQL = f"""WITH {CURRENT_CTE},
kept AS (SELECT {CLEAN_LABEL} AS target, debtor FROM cur),
k AS (SELECT * FROM kept WHERE target IS NOT NULL AND debtor IS NOT NULL)
SELECT t.target, d.debtor, count(k.target) AS n
FROM (SELECT DISTINCT target FROM k) t, (SELECT DISTINCT debtor FROM k) d
LEFT JOIN k ON k.target = t.target AND k.debtor = d.debtor
GROUP BY t.target, d.debtor"""

CROSSTAB_NORMALIZED_SQL = f"""WITH {CURRENT_CTE},
kept AS (SELECT {CLEAN_LABEL} AS target, scholarship_holder FROM cur),
k AS (SELECT * FROM kept WHERE target IS NOT NULL AND scholarship_holder IS NOT NULL),
grid AS (
  SELECT t.target, s.scholarship_holder, count(k.target) AS n
  FROM (SELECT DISTINCT target FROM k) t, (SELECT DISTINCT scholarship_holder FROM k) s
  LEFT JOIN k ON k.target = t.target AND k.scholarship_holder = s.scholarship_holder
  GROUP BY t.target, s.scholarship_holder
)
SELECT target, scholarship_holder, n, n / sum(n) OVER (PARTITION BY target) AS share FROM grid"""

DESCRIBE_SQL = f"""WITH {CURRENT_CTE}
""" + union_per_column(
    "SELECT '{c}' AS feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max "
    "FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM cur)", NUMERIC_FEATURES)

HEAD_SQL = f"""WITH {CURRENT_CTE}
SELECT id, course, target, ingested_at FROM cur ORDER BY id LIMIT 5"""

DROPOUT_RATE_BY_COURSE_SQL = f"""WITH {LABELLED_CTE}
SELECT l.course, c.label AS course_label, count(*) AS n,
       avg(CASE WHEN l.label = 'Dropout' THEN 1.0 ELSE 0.0 END) AS dropout_rate,
       avg(CASE WHEN l.label = 'Enrolled' THEN 1.0 ELSE 0.0 END) AS enrolled_rate,
       avg(CASE WHEN l.label = 'Graduate' THEN 1.0 ELSE 0.0 END) AS graduate_rate
FROM lab l LEFT JOIN code_labels c ON c.field = 'course' AND c.code = l.course
WHERE l.course IS NOT NULL
GROUP BY l.course, c.label"""

ORDER_CATEGORIES_SQL = f"""WITH {CURRENT_CTE}
SELECT id, target,
       CASE WHEN target IN ('Dropout', 'Enrolled', 'Graduate') THEN target END AS level,
       CASE target WHEN 'Dropout' THEN 1 WHEN 'Enrolled' THEN 2 WHEN 'Graduate' THEN 3 END AS level_position
FROM cur"""

DECODE_CATEGORIES_SQL = f"""WITH {CURRENT_CTE}
SELECT cur.id, cur.marital_status, m.label AS marital_label, cur.gender, g.label AS gender_label
FROM cur
LEFT JOIN code_labels m ON m.field = 'marital_status' AND m.code = cur.marital_status
LEFT JOIN code_labels g ON g.field = 'gender' AND g.code = cur.gender"""

APPLICANT_SHIFT_SQL = f"""WITH {CURRENT_CTE},
app AS (SELECT * FROM applicants QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1),
e AS (
""" + union_per_column(
    "SELECT '{c}' AS feature, count(v) AS n, avg(v) AS mean, count(*) FILTER (WHERE v IS NULL) / count(*) AS ms "
    "FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM cur)", NUMERIC_FEATURES) + """
),
a AS (
""" + union_per_column(
    "SELECT '{c}' AS feature, count(v) AS n, avg(v) AS mean, count(*) FILTER (WHERE v IS NULL) / count(*) AS ms "
    "FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM app)", NUMERIC_FEATURES) + """
)
SELECT e.feature, e.n AS n_enrolled, e.mean AS mean_enrolled, e.ms AS missing_share_enrolled,
       a.n AS n_applicants, a.mean AS mean_applicants, a.ms AS missing_share_applicants,
       a.mean - e.mean AS mean_diff
FROM e JOIN a USING (feature)"""

CLASS_RATES_SQL = f"""WITH {LABELLED_CTE},
long AS (
""" + union_per_column("SELECT '{c}' AS feature, {c} AS category, label FROM lab WHERE {c} IS NOT NULL",
                       CATEGORICAL_FEATURES) + """
),
levels AS (SELECT feature FROM long GROUP BY feature HAVING count(DISTINCT category) > 2),
classes AS (SELECT unnest(['Dropout', 'Enrolled', 'Graduate']) AS class),
per AS (SELECT feature, category, count(*) AS n,
               count(*) FILTER (WHERE label = 'Dropout') AS kd, count(*) FILTER (WHERE label = 'Enrolled') AS ke,
               count(*) FILTER (WHERE label = 'Graduate') AS kg
        FROM long WHERE feature IN (SELECT feature FROM levels) GROUP BY feature, category)
SELECT feature, category, class, n,
       CASE class WHEN 'Dropout' THEN kd WHEN 'Enrolled' THEN ke ELSE kg END / n AS rate
FROM per, classes"""

# One row per feature column: distinct non-missing values of the current records.
CARDINALITY_SQL = f"""WITH {CURRENT_CTE},
counts AS (
""" + union_per_column(
    "SELECT '{c}' AS column_name, count(DISTINCT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c} END) AS n_distinct "
    "FROM cur", CATEGORICAL_FEATURES + NUMERIC_FEATURES) + """
)
SELECT c.column_name, r.role, c.n_distinct, c.n_distinct <= 2 AS is_binary
FROM counts c JOIN feature_roles r USING (column_name)
WHERE r.role IN ('categorical', 'numeric')"""

# Position and type come from the catalog; counts from one scan per column.
PROFILE_INTAKE_SQL = """WITH cols AS (
  SELECT (ordinal_position - 1)::INTEGER AS position, column_name,
         CASE WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'BIGINT' THEN 'bigint'
              WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'VARCHAR' THEN 'string'
              WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' END AS data_type
  FROM information_schema.columns WHERE table_name = 'enrollments'
),
counts AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({v}) AS n_missing, "
    f"count(DISTINCT {v}) AS n_distinct FROM enrollments"
    for f in ENROLLMENTS_SCHEMA.fields
    for v in [f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END" if f.dataType.simpleString() == "double" else f.name]) + """
)
SELECT position, column_name, data_type, n_rows, n_missing, n_distinct FROM cols JOIN counts USING (column_name)"""
