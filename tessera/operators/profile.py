"""Table profiles: shapes, types, missing cells, distinct values, counts and summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import is_floating, missing, nan_to_null, qcol
from tessera.operators.ordered import numbered
from tessera.operators.quantiles import exact_quantiles


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """``DataFrame.unpivot`` with every column referenced by its exact name."""
    return df.unpivot([qcol(i) for i in ids], [qcol(v) for v in values], name_col, value_col)


def to_long(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
            name_col: str = "feature", value_col: str = "value", drop_missing: bool = True) -> DataFrame:
    """Unpivot numeric columns into (ids..., name, value double).

    NaN becomes null, and with ``drop_missing`` null values are removed.
    """
    cast = df.select(*[qcol(i) for i in ids],
                     *[nan_to_null(qcol(c).cast("double")).alias(c) for c in cols])
    long_df = unpivot(cast, ids, cols, name_col, value_col)
    if drop_missing:
        long_df = long_df.filter(F.col(value_col).isNotNull())
    return long_df


def with_all_features(found: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A row for each of ``cols``: those without any value get n = 0 and nulls."""
    names = found.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    rest = [F.coalesce("n", F.lit(0).cast("bigint")).alias("n") if c == "n" else F.col(c) for c in found.columns if c != "feature"]
    return names.join(found, "feature", "left").select("feature", *rest)


def table_shape(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Row count and column count of a table."""
    out = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "n_rows", "n_columns")
    return out


def schema_rows(schema: T.StructType, table_name: str | None = None) -> list[tuple]:
    rows = []
    for pos, field in enumerate(schema.fields):
        row = (pos, field.name, field.dataType.simpleString())
        rows.append((table_name, *row) if table_name is not None else row)
    return rows


def column_types(spark: SparkSession, df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Names, positions and SQL type names of a table's columns. Reads no rows."""
    cols = "position int, column_name string, data_type string"
    if table_name is not None:
        cols = "table_name string, " + cols
    return spark.createDataFrame(schema_rows(df.schema, table_name), cols)


def select_numeric(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Columns whose storage type is numeric, in stored order. Reads no rows."""
    rows = [(pos, f.name, f.dataType.simpleString()) for pos, f in enumerate(df.schema.fields)
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None, with_rows: bool = False) -> DataFrame:
    """Missing cells per column (null, or NaN in floating columns) and in total.

    One aggregation pass with partial aggregation; the single result row is
    then unpivoted. ``with_rows`` adds the table's row count ``n_rows``.
    """
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(missing(qcol(c), is_floating(types[c]))).alias(c) for c in cols])
    total = sum((F.col(f"`{c}`") for c in cols), F.lit(0)).alias("__total")
    long_df = unpivot(counts.select("*", total), ["__rows", "__total"], cols, "column_name", "n_missing")
    out = [F.col("column_name"), F.col("n_missing"), F.col("__total").cast("bigint").alias("total_missing")]
    if with_rows:
        out.append(F.col("__rows").alias("n_rows"))
    return long_df.select(*out)


def _typed_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot any columns into (column_name, whole bigint, num double, txt string), missing values dropped.

    Whole numbers and times (as microseconds) land in ``whole``, floating ones
    in ``num`` and everything else in ``txt``, so that each kind compares
    exactly. NaN counts as missing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    kinds: dict[str, dict] = {"whole": {}, "num": {}, "txt": {}}
    for c in cols:
        if isinstance(types[c], T.IntegralType):
            kinds["whole"][c] = qcol(c).cast("bigint")
        elif isinstance(types[c], (T.TimestampType, T.TimestampNTZType, T.DateType)):
            kinds["whole"][c] = F.unix_micros(qcol(c).cast("timestamp"))
        elif isinstance(types[c], (T.FloatType, T.DoubleType)):
            kinds["num"][c] = nan_to_null(qcol(c).cast("double"))
        else:
            kinds["txt"][c] = qcol(c).cast("string")
    empty = {"whole": "bigint", "num": "double", "txt": "string"}
    parts = [unpivot(df.select(*[e.alias(c) for c, e in found.items()]), [], list(found), "column_name", kind)
             .filter(F.col(kind).isNotNull())
             .select("column_name", *[F.col(kind) if k == kind else F.lit(None).cast(t).alias(k) for k, t in empty.items()])
             for kind, found in kinds.items() if found]
    return reduce(DataFrame.unionByName, parts)


def _with_all_columns(df: DataFrame, found: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left") \
        .select("column_name", F.coalesce(value, F.lit(0)).cast("bigint").alias(value))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-missing values per column: (column_name, n_distinct).

    The table is unpivoted to (column, value) and deduplicated with a
    partial aggregation, so each column's distinct values are counted after
    repeats collapse map-side. NaN counts as missing.
    """
    cols = list(cols) if cols is not None else df.columns
    found = _typed_long(df, cols).distinct().groupBy("column_name") \
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    return _with_all_columns(df, found, cols, "n_distinct")


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-missing values per column.

    One aggregation over unpivoted (column, value hash) rows, so each task
    keeps one fixed-size sketch per column and only sketches are shuffled.
    ``rsd`` is the target relative standard deviation.
    """
    cols = list(cols) if cols is not None else df.columns
    found = _typed_long(df, cols).groupBy("column_name").agg(
        F.approx_count_distinct(F.xxhash64("whole", "num", "txt"), rsd).alias("n_distinct_approx"))
    return _with_all_columns(df, found, cols, "n_distinct_approx")


def value_counts(df: DataFrame, col: str, value_name: str | None = None) -> DataFrame:
    """Rows per non-null value, with a rank by count (ties to the smaller value)."""
    name = value_name or col
    counts = df.filter(qcol(col).isNotNull()).groupBy(qcol(col).alias(name)) \
        .agg(F.count(F.lit(1)).alias("n"))
    return numbered(counts, [F.col("n").desc(), qcol(name).asc()], "rank").withColumn("rank", F.col("rank").cast("int"))


def crosstab(df: DataFrame, row: str, col: str, row_name: str | None = None,
             col_name: str | None = None) -> DataFrame:
    """Two-way counts over every seen (row, col) level pair, empty cells as 0.

    Rows with a null in either key are dropped. All work but the count runs on
    one row per seen pair; the levels never reach the driver.
    """
    return _cells(df, row, col, row_name, col_name).drop("__total")


def _cells(df: DataFrame, row: str, col: str, row_name: str | None, col_name: str | None) -> DataFrame:
    """:func:`crosstab` with the total of each row level as ``__total``."""
    rname, cname = row_name or row, col_name or col
    counts = df.filter(qcol(row).isNotNull() & qcol(col).isNotNull()) \
        .groupBy(qcol(row).alias(rname), qcol(col).alias(cname)).agg(F.count(F.lit(1)).alias("__n"))
    # Every level's total needs the same counts, so Spark computes them once for all three uses.
    rows = counts.groupBy(rname).agg(F.sum("__n").alias("__total"))
    cols = counts.groupBy(cname).agg(F.sum("__n").alias("__of_col"))
    grid = rows.crossJoin(cols)  # a cell for each pair of levels, which is what is asked for
    return grid.join(counts, [rname, cname], "left") \
        .select(rname, cname, F.coalesce("__n", F.lit(0)).cast("bigint").alias("n"), "__total")


def crosstab_normalized(df: DataFrame, row: str, col: str, row_name: str | None = None,
                        col_name: str | None = None) -> DataFrame:
    """:func:`crosstab` plus ``share``: each cell over its row total."""
    return _cells(df, row, col, row_name, col_name).withColumn("share", F.col("n") / F.col("__total")).drop("__total")


def class_rates(df: DataFrame, cols: Sequence[str], label: str, classes: Sequence[str]) -> DataFrame:
    """P(class | category) for each feature and category, unsmoothed.

    Rows with a null label or a null category are ignored. All features are
    answered by one aggregation over the unpivoted (feature, category,
    label) rows, with one conditional count per class.
    """
    labelled = df.select(qcol(label).alias("__label"), *[qcol(c).cast("int").alias(c) for c in cols]) \
        .filter(F.col("__label").isNotNull())
    long_df = unpivot(labelled, ["__label"], cols, "feature", "category").filter(F.col("category").isNotNull())
    counted = long_df.groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("__label") == F.lit(c)).alias(f"__k{i}") for i, c in enumerate(classes)])
    pairs = F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"__k{i}").alias("k"))
                      for i, c in enumerate(classes)])
    return counted.select("feature", "category", "n", F.inline(pairs)) \
        .select("feature", "category", "class", "n", (F.col("k") / F.col("n")).alias("rate"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, quartiles (linear interpolation) and max per column.

    Moments come from one aggregation; exact quartiles from
    :func:`exact_quantiles` over distinct values.
    """
    long_df = to_long(df, cols)
    moments = long_df.groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(long_df, ["feature"], "value", [0.25, 0.5, 0.75])
    return with_all_features(moments.join(quarts, "feature").select(
        "feature", "n", "mean", "std", "min",
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max"), cols)


def approx_describe(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """:func:`describe` with Greenwald-Khanna quartiles for very large tables.

    Each quartile is an observed value whose rank error is at most
    n / ``accuracy``. One aggregation pass with bounded memory per task.
    """
    long_df = to_long(df, cols)
    agg = long_df.groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
        F.max("value").alias("max"))
    return with_all_features(agg.select("feature", "n", "mean", "min",
                      F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                      F.col("__q")[2].alias("q3"), "max"), cols)


def head(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by the given order (a top-k, not a full sort)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[qcol(k) for k in keys]).limit(n)
