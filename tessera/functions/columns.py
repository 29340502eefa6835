"""Column expressions shared by the operators.

Everything here returns a ``Column`` so it stays inside Catalyst and
whole-stage code generation; nothing runs per row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# The outcome classes in sorted order, which is also the order of every
# score and probability column.
CLASSES: tuple[str, ...] = ("Dropout", "Enrolled", "Graduate")

# White space stripped from labels before matching: space, tab, no-break space.
LABEL_WHITESPACE = " \t\u00a0"


def qcol(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds.

    Names with dots, spaces, quotes or parentheses break ``F.col`` parsing,
    so every operator goes through this helper.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(data_type) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def nan_to_null(column: Column) -> Column:
    """NaN becomes null; other values, including null, pass through."""
    return F.when(F.isnan(column), F.lit(None)).otherwise(column)


def missing(column: Column, floating: bool) -> Column:
    """True for null cells, and for NaN in floating point columns."""
    if floating:
        return column.isNull() | F.isnan(column)
    return column.isNull()


def clean_label(column: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Trim white space, match case-insensitively and return the canonical spelling.

    Values that match no class, and nulls, become null.
    """
    key = F.lower(F.btrim(column, F.lit(LABEL_WHITESPACE)))
    out = F.lit(None).cast("string")
    for name in reversed(classes):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def class_index(label: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Zero-based position of a label in the sorted class list, as a double."""
    return (F.array_position(F.array(*[F.lit(c) for c in classes]), label) - 1).cast("double")


def class_name(index: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Inverse of :func:`class_index`."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), index.cast("int") + 1)


def holdout_flag(key: Column, seed: int = 42, cut: str = "33333333") -> Column:
    """True when the MD5 of ``'<seed>:<key>'`` sorts below ``cut``.

    With the default cut one fifth of the hash space is held out. The split
    depends only on the key and the seed, never on partitioning or order.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))) < F.lit(cut)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I(x; a, b), evaluated in the JVM."""
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def argmax_class(probabilities: Sequence[Column], classes: Sequence[str] = CLASSES) -> Column:
    """Class with the largest probability; ties go to the earliest class."""
    best = F.greatest(*probabilities)
    out = F.lit(None).cast("string")
    for name, p in reversed(list(zip(classes, probabilities))):
        out = F.when(p == best, F.lit(name)).otherwise(out)
    return out


def in_utc(ts: Column) -> Column:
    """``ts`` as a clock in UTC shows it, whatever the session's time zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def week_start(ts: Column) -> Column:
    """Monday (UTC) that starts the week holding ``ts``."""
    return F.to_date(F.date_trunc("week", in_utc(ts)))


def month_start(ts: Column) -> Column:
    """First day (UTC) of the month holding ``ts``."""
    return F.to_date(F.date_trunc("month", in_utc(ts)))
