"""Readers for the student intake tables.

Every table is read with its declared schema. Before the scan, the file
footer's schema is compared with the declaration so a missing or retyped
column fails loudly instead of turning into a column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 36 feature columns of a student record, in stored order, with their types.
FEATURE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("marital_status", T.IntegerType()),
    ("application_mode", T.IntegerType()),
    ("application_order", T.IntegerType()),
    ("course", T.IntegerType()),
    ("daytime_evening_attendance", T.IntegerType()),
    ("previous_qualification", T.IntegerType()),
    ("previous_qualification_grade", T.DoubleType()),
    ("nacionality", T.IntegerType()),
    ("mothers_qualification", T.IntegerType()),
    ("fathers_qualification", T.IntegerType()),
    ("mothers_occupation", T.IntegerType()),
    ("fathers_occupation", T.IntegerType()),
    ("admission_grade", T.DoubleType()),
    ("displaced", T.IntegerType()),
    ("educational_special_needs", T.IntegerType()),
    ("debtor", T.IntegerType()),
    ("tuition_fees_up_to_date", T.IntegerType()),
    ("gender", T.IntegerType()),
    ("scholarship_holder", T.IntegerType()),
    ("age_at_enrollment", T.IntegerType()),
    ("international", T.IntegerType()),
    ("curricular_units_1st_sem_credited", T.IntegerType()),
    ("curricular_units_1st_sem_enrolled", T.IntegerType()),
    ("curricular_units_1st_sem_evaluations", T.IntegerType()),
    ("curricular_units_1st_sem_approved", T.IntegerType()),
    ("curricular_units_1st_sem_grade", T.DoubleType()),
    ("curricular_units_1st_sem_without_evaluations", T.IntegerType()),
    ("curricular_units_2nd_sem_credited", T.IntegerType()),
    ("curricular_units_2nd_sem_enrolled", T.IntegerType()),
    ("curricular_units_2nd_sem_evaluations", T.IntegerType()),
    ("curricular_units_2nd_sem_approved", T.IntegerType()),
    ("curricular_units_2nd_sem_grade", T.DoubleType()),
    ("curricular_units_2nd_sem_without_evaluations", T.IntegerType()),
    ("unemployment_rate", T.DoubleType()),
    ("inflation_rate", T.DoubleType()),
    ("gdp", T.DoubleType()),
)

FEATURE_NAMES: tuple[str, ...] = tuple(name for name, _ in FEATURE_COLUMNS)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ENROLLMENTS_SCHEMA = _struct(
    [("id", T.LongType()), *FEATURE_COLUMNS, ("target", T.StringType()),
     ("submitted_at", T.TimestampType()), ("ingested_at", T.TimestampType())]
)
APPLICANTS_SCHEMA = _struct(
    [("id", T.LongType()), *FEATURE_COLUMNS,
     ("submitted_at", T.TimestampType()), ("ingested_at", T.TimestampType())]
)
FORECASTS_SCHEMA = _struct(
    [("forecast_id", T.LongType()), ("id", T.LongType()), ("model", T.StringType()),
     ("predicted", T.StringType()), ("score_dropout", T.DoubleType()),
     ("score_enrolled", T.DoubleType()), ("score_graduate", T.DoubleType()),
     ("scored_at", T.TimestampType())]
)
CODE_LABELS_SCHEMA = _struct(
    [("field", T.StringType()), ("code", T.IntegerType()), ("label", T.StringType())]
)
FEATURE_ROLES_SCHEMA = _struct(
    [("column_name", T.StringType()), ("role", T.StringType()), ("position", T.IntegerType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "enrollments": ENROLLMENTS_SCHEMA,
    "applicants": APPLICANTS_SCHEMA,
    "outcome_forecasts": FORECASTS_SCHEMA,
    "code_labels": CODE_LABELS_SCHEMA,
    "feature_roles": FEATURE_ROLES_SCHEMA,
}

INTAKE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name!r}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one intake table with its declared schema.

    ``validate`` checks the stored footer schema first; the check reads
    metadata only, never rows.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored, with the schema found in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_values: str = "NA") -> DataFrame:
    """Read a CSV file with a header row.

    A given schema avoids the extra inference pass. ``null_values`` is the
    token read as a missing value, so a numeric column holding it keeps its
    numeric type.
    """
    reader = spark.read.option("header", True).option("nullValue", null_values)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
