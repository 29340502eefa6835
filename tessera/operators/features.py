"""Feature preparation: category handling, scaling, target encoding and label helpers.

Anything learned from data is a small fitted object holding model-sized
state (means, standard deviations, a rate table); applying it is a plain
projection or a join and stays lazy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import nan_to_null, qcol
from tessera.operators.summaries import summarize

# Largest lookup table broadcast to every task without a shuffle join.
BROADCAST_ROWS = 1_000_000


def order_categories(df: DataFrame, col: str, levels: Sequence[str], level_col: str = "level",
                     position_col: str = "level_position") -> DataFrame:
    """Fix a column's levels and their order; other values become null."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, qcol(col)).cast("int")
    return df.withColumn(level_col, F.when(pos > 0, qcol(col))) \
        .withColumn(position_col, F.when(pos > 0, pos))


def decode_categories(df: DataFrame, codes: DataFrame, columns: Mapping[str, str],
                      field_col: str = "field", code_col: str = "code", label_col: str = "label") -> DataFrame:
    """Attach a readable name to coded values from a (field, code, label) dictionary.

    Null or unknown codes get null names. The dictionary is joined by
    broadcast when it is small enough, else by a shuffle join.
    """
    out = df
    for column, name in columns.items():
        lookup = codes.filter(F.col(field_col) == F.lit(column)) \
            .select(F.col(code_col).alias(f"__code_{name}"), F.col(label_col).alias(name))
        out = sized_join(out, lookup, qcol(column) == F.col(f"__code_{name}")).drop(f"__code_{name}")
    return out


def sized_join(left: DataFrame, right: DataFrame, on: Column, how: str = "left",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``right`` by broadcast when its row count is within ``max_rows``.

    The count runs first, so only a side of proven size is shipped to every
    task; larger sides go through a regular shuffle join.
    """
    n = right.count()
    side = F.broadcast(right) if n <= max_rows else right
    return left.join(side, on, how)


@dataclass
class ScalerModel:
    """Z-score state: mean and population standard deviation per column."""

    means: dict[str, float]
    stds: dict[str, float]

    def column(self, name: str, source: Column | None = None) -> Column:
        """Scaled value of one column; 0 when its std is 0, null when missing."""
        x = nan_to_null((source if source is not None else qcol(name)).cast("double"))
        m, s = self.means.get(name), self.stds.get(name)
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        cols = list(cols) if cols is not None else list(self.means)
        return df.withColumns({c: self.column(c) for c in cols})


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Mean and population std of each column over non-missing values, in one pass."""
    found = summarize(df, cols)
    there = found.counts > 0
    return ScalerModel({c: float(m) if known else None for c, m, known in zip(cols, found.means, there)},
                       {c: float(s) if known else None for c, s, known in zip(cols, found.stds, there)})


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Z-score columns with their own population statistics."""
    return fit_scaler(df, cols).transform(df, cols)


@dataclass
class TargetEncoderModel:
    """Per (feature, category) class rates, plus class priors for unseen values.

    ``rates`` is a long DataFrame (feature, category, class_0 ... class_K-1)
    of model size: one row per seen category of each encoded feature.
    """

    features: list[str]
    classes: list[str]
    rates: DataFrame
    priors: dict[str, float] = field(default_factory=dict)
    n_rates: int = 0

    def output_name(self, feature: str, cls: str, lower: bool = False) -> str:
        return f"{feature}_{cls.lower() if lower else cls}"

    def transform(self, df: DataFrame, fill_unseen: bool = False, lower: bool = False,
                  keep_original: bool = True) -> DataFrame:
        """Attach each row's class rates for every encoded feature.

        Unseen or null categories get null rates, or the training class
        priors with ``fill_unseen``.
        """
        out = df
        small = self.n_rates <= BROADCAST_ROWS
        for f in self.features:
            table = self.rates.filter(F.col("feature") == F.lit(f)).select(
                F.col("category").alias("__cat"),
                *[F.col(f"__r{i}").alias(self.output_name(f, c, lower)) for i, c in enumerate(self.classes)])
            side = F.broadcast(table) if small else table
            out = out.join(side, qcol(f).cast("int") == F.col("__cat"), "left").drop("__cat")
            if fill_unseen:
                out = out.withColumns({
                    self.output_name(f, c, lower): F.coalesce(F.col(self.output_name(f, c, lower)),
                                                               F.lit(self.priors.get(c, 0.0)))
                    for c in self.classes})
            if not keep_original:
                out = out.drop(f)
        return out

    def encoded_columns(self, lower: bool = False) -> list[str]:
        return [self.output_name(f, c, lower) for f in self.features for c in self.classes]


def fit_target_encoder(df: DataFrame, features: Sequence[str], label: str,
                       classes: Sequence[str]) -> TargetEncoderModel:
    """Learn P(class | category) for each feature from rows with a label.

    All features are answered by one aggregation over unpivoted
    (feature, category, label) rows. The result is cached: it is small and
    every transform reuses it.
    """
    from tessera.operators.profile import class_rates
    long_rates = class_rates(df, features, label, classes)
    wide = long_rates.groupBy("feature", "category").agg(
        *[F.max(F.when(F.col("class") == F.lit(c), F.col("rate"))).alias(f"__r{i}")
          for i, c in enumerate(classes)]).cache()
    n_rates = wide.count()
    lab = df.filter(qcol(label).isNotNull())
    prior_row = lab.agg(F.count(F.lit(1)).alias("n"),
                        *[F.count_if(qcol(label) == F.lit(c)).alias(f"k{i}") for i, c in enumerate(classes)]) \
        .collect()[0]
    priors = {c: (prior_row[f"k{i}"] / prior_row["n"] if prior_row["n"] else 0.0) for i, c in enumerate(classes)}
    return TargetEncoderModel(list(features), list(classes), wide, priors, n_rates)


def index_labels(df: DataFrame, label: str) -> DataFrame:
    """Number distinct labels in code-point order: (class, class_index, n)."""
    counts = df.filter(qcol(label).isNotNull()).groupBy(qcol(label).alias("class")) \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("class").asc())
    return counts.select("class", (F.row_number().over(w) - 1).cast("int").alias("class_index"), "n")


def index_labels_first_seen(df: DataFrame, label: str, order_by: Sequence[str],
                            key: str = "id") -> DataFrame:
    """Number distinct labels in order of their first row: (class, class_index, first_seen_id).

    Each label's first row is found by an aggregate (min of an ordered
    struct), so only one row per label reaches the final ordering.
    """
    order = F.struct(*[qcol(c) for c in order_by], qcol(key).alias("__key"))
    first = df.filter(qcol(label).isNotNull()).groupBy(qcol(label).alias("class")) \
        .agg(F.min(order).alias("__first"))
    w = Window.orderBy(F.col("__first"))
    return first.select("class", (F.row_number().over(w) - 1).cast("int").alias("class_index"),
                        F.col("__first.__key").alias("first_seen_id"))


def binarize_labels(df: DataFrame, label: str, classes: Sequence[str],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One 0/1 indicator column per listed class."""
    names = list(names) if names is not None else [f"is_{c.lower()}" for c in classes]
    return df.withColumns({n: (qcol(label) == F.lit(c)).cast("int") for n, c in zip(names, classes)})


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights per class present: (class, n, weight = N / (K × n))."""
    counts = df.filter(qcol(label).isNotNull()).groupBy(qcol(label).alias("class")) \
        .agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("n").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("n")))


def with_balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (the weight table has one row per class)."""
    weights = {r["class"]: r["weight"] for r in class_weights(df, label).collect()}
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(qcol(label) == F.lit(c), F.lit(float(w))).otherwise(expr)
    return df.withColumn(weight_col, expr)
