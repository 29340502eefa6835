"""Who is at risk of dropping out: single students, and groups that share traits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import nan_to_null, qcol
from tessera.operators import features as FT
from tessera.operators import models as M
from tessera.operators.profiles import risk_profiles
from tessera.plans.common import labelled_enrollments, load_roles
from tessera.plans.profiling import multilevel_categoricals
from tessera.sources import materialize, new_location

FINISHED = ("Dropout", "Graduate")
RANK_BUCKETS = 1000


def rank_within(df: DataFrame, group: str, score: str, key: str, name: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 by falling ``score`` (0 to 1), ties by ``key``.

    Rows are ordered inside narrow score bands, and each band starts after
    those above it, so no task sorts a whole group. A null group is a group.
    """
    banded = df.withColumn("__band", F.floor(qcol(score) * RANK_BUCKETS).cast("int"))
    above = Window.partitionBy("__group").orderBy(F.col("__b").desc())
    bands = banded.groupBy(qcol(group).alias("__group"), F.col("__band").alias("__b")).agg(F.count(F.lit(1)).alias("__n")) \
        .withColumn("__before", F.sum("__n").over(above) - F.col("__n"))
    inside = Window.partitionBy(qcol(group), "__band").orderBy(qcol(score).desc(), qcol(key))
    placed = banded.withColumn("__place", F.row_number().over(inside))
    joined = placed.join(bands, qcol(group).eqNullSafe(F.col("__group")) & (F.col("__band") == F.col("__b")))
    return joined.select(*[qcol(c) for c in df.columns], (F.col("__before") + F.col("__place")).cast("int").alias(name))


def rank_students_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dropout risk of every student still enrolled, and their place within the programme.

    A logistic model with balanced classes learns from the students who left
    or graduated. Categories of more than two values enter as their share of
    dropouts; missing values take what the fitted rows have on average. The
    ranked list is written to the shared folder.
    """
    roles = load_roles(spark, data_dir)
    rows = materialize(spark, labelled_enrollments(spark, data_dir).select("id", "label", *roles.numeric, *roles.categorical),
                       new_location(spark, "risk_rows"))
    finished = rows.filter(F.col("label").isin(*FINISHED))
    many = multilevel_categoricals(finished, roles.categorical)
    plain = [*roles.numeric, *(c for c in roles.categorical if c not in many)]
    encoder = FT.fit_target_encoder(finished, many, "label", FINISHED)
    means = FT.fit_scaler(finished, plain).means

    def filled(df: DataFrame) -> DataFrame:
        numbers = {c: F.coalesce(nan_to_null(qcol(c).cast("double")), F.lit(means[c] or 0.0)) for c in plain}
        course = df.withColumn("__course", F.col("course"))
        return encoder.transform(course, fill_unseen=True).withColumns(numbers)

    features = [*plain, *(encoder.output_name(c, "Dropout") for c in many)]
    scaler = FT.fit_scaler(filled(finished), features)
    train = FT.with_balanced_weights(scaler.transform(filled(finished), features).select("label", *features), "label")
    model = M.logistic_regression(train, features, "label", weight="weight", classes=FINISHED, family="binomial")
    enrolled = scaler.transform(filled(rows.filter(F.col("label") == "Enrolled")), features)
    scored = model.predict(enrolled, keep=["id", "__course"]).select("id", F.col("__course").alias("course"), "p_dropout")
    scored = materialize(spark, scored, new_location(spark, "risk_scores"))
    return materialize(spark, rank_within(scored, "course", "p_dropout", "id", "risk_rank"), new_location(spark, "students_at_risk"))


def dropout_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three student traits in which dropout concentrates.

    A combination is listed if at least one in a hundred students has it and
    more of them leave than of any wider group that it belongs to.
    """
    traits = load_roles(spark, data_dir).categorical
    rows = labelled_enrollments(spark, data_dir).select(*traits, (F.col("label") == "Dropout").alias("left"))
    rows = materialize(spark, rows, new_location(spark, "student_traits"))
    return risk_profiles(rows, traits, "left").withColumnsRenamed({"n_outcome": "n_dropouts", "rate": "dropout_rate"})
