"""Sources and sinks: intake readers and shared-folder storage."""

from tessera.sources.intake import (
    APPLICANTS_SCHEMA,
    CODE_LABELS_SCHEMA,
    ENROLLMENTS_SCHEMA,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FEATURE_ROLES_SCHEMA,
    FORECASTS_SCHEMA,
    INTAKE_TABLES,
    SCHEMAS,
    SchemaMismatch,
    check_schema,
    read_csv,
    read_stored,
    read_table,
    table_path,
)
from tessera.sources.storage import NoSharedFolder, materialize, new_location, shared_root, write_table

__all__ = [
    "APPLICANTS_SCHEMA",
    "CODE_LABELS_SCHEMA",
    "ENROLLMENTS_SCHEMA",
    "FEATURE_COLUMNS",
    "FEATURE_NAMES",
    "FEATURE_ROLES_SCHEMA",
    "FORECASTS_SCHEMA",
    "INTAKE_TABLES",
    "NoSharedFolder",
    "SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "materialize",
    "new_location",
    "read_csv",
    "read_stored",
    "read_table",
    "shared_root",
    "table_path",
    "write_table",
]
