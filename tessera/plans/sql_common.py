"""SQL fragments shared by the equivalent SQL statements that check the jobs.

The statements are plain SQL over the intake tables registered as
views under their own names; tests run them on DuckDB and compare them
with the Spark jobs.
"""

from tessera.sources import FEATURE_NAMES

# Latest version of every labelled record.
CURRENT_CTE = """cur AS (
  SELECT * FROM enrollments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)"""

# The outcome label trimmed of space, tab and no-break space, matched case-insensitively.
CLEAN_LABEL = """CASE lower(trim(target, ' ' || chr(9) || chr(160)))
    WHEN 'dropout' THEN 'Dropout' WHEN 'enrolled' THEN 'Enrolled' WHEN 'graduate' THEN 'Graduate' END"""

# Role-numeric and role-categorical columns of the labelled table, for the equivalent SQL.
NUMERIC_FEATURES = (
    "application_order", "previous_qualification_grade", "admission_grade", "age_at_enrollment",
    "curricular_units_1st_sem_credited", "curricular_units_1st_sem_enrolled",
    "curricular_units_1st_sem_evaluations", "curricular_units_1st_sem_approved",
    "curricular_units_1st_sem_grade", "curricular_units_1st_sem_without_evaluations",
    "curricular_units_2nd_sem_credited", "curricular_units_2nd_sem_enrolled",
    "curricular_units_2nd_sem_evaluations", "curricular_units_2nd_sem_approved",
    "curricular_units_2nd_sem_grade", "curricular_units_2nd_sem_without_evaluations",
    "unemployment_rate", "inflation_rate", "gdp",
)
CATEGORICAL_FEATURES = (
    "marital_status", "application_mode", "course", "daytime_evening_attendance", "previous_qualification",
    "nacionality", "mothers_qualification", "fathers_qualification", "mothers_occupation", "fathers_occupation",
    "displaced", "educational_special_needs", "debtor", "tuition_fees_up_to_date", "gender",
    "scholarship_holder", "international",
)

LABELLED_CTE = CURRENT_CTE + f""",
lab AS (SELECT *, {CLEAN_LABEL} AS label FROM cur WHERE {CLEAN_LABEL} IS NOT NULL)"""


def union_per_column(template: str, columns) -> str:
    """``template`` formatted with ``{c}`` for each column, joined by UNION ALL."""
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


__all__ = ["CATEGORICAL_FEATURES", "CLEAN_LABEL", "CURRENT_CTE", "FEATURE_NAMES", "LABELLED_CTE",
           "NUMERIC_FEATURES", "union_per_column"]
