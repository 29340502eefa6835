"""Reusable column expressions."""

from tessera.functions.columns import (
    CLASSES,
    LABEL_WHITESPACE,
    argmax_class,
    class_index,
    class_name,
    clean_label,
    holdout_flag,
    in_utc,
    is_floating,
    missing,
    month_start,
    nan_to_null,
    qcol,
    regularized_beta,
    week_start,
)

__all__ = [
    "CLASSES",
    "LABEL_WHITESPACE",
    "argmax_class",
    "class_index",
    "class_name",
    "clean_label",
    "holdout_flag",
    "in_utc",
    "is_floating",
    "missing",
    "month_start",
    "nan_to_null",
    "qcol",
    "regularized_beta",
    "week_start",
]
