"""Evaluation of the outcome forecasts supplied by external models.

Truth is the cleaned label of each student's latest record. Forecast
copies count once. All models are evaluated in the same pass, grouped by
``model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import CLASSES
from tessera.operators import calibration as CB
from tessera.operators import evaluate as EV
from tessera.plans.common import truth_by_id
from tessera.plans.sql_common import CLEAN_LABEL, CURRENT_CTE, union_per_column
from tessera.sources import materialize, new_location, read_table

SCORE_COLUMNS = {c: f"score_{c.lower()}" for c in CLASSES}
STUDENT_FLAGS = ("daytime_evening_attendance", "displaced", "educational_special_needs", "debtor",
                 "tuition_fees_up_to_date", "gender", "scholarship_holder", "international")


def unique_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows with exact copies removed (copies share ``forecast_id``)."""
    return read_table(spark, data_dir, "outcome_forecasts").dropDuplicates(["forecast_id"])


def forecasts_with_truth(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unique forecasts joined to the truth of their student (inner: unknown ids drop out)."""
    return unique_forecasts(spark, data_dir).join(truth_by_id(spark, data_dir, extra), "id")


def scored_forecasts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Forecasts that count: known truth and a non-null prediction."""
    return forecasts_with_truth(spark, data_dir, extra) \
        .filter(F.col("truth").isNotNull() & F.col("predicted").isNotNull())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct forecasts per model."""
    return EV.accuracy(scored_forecasts(spark, data_dir), "truth", "predicted", ["model"]) \
        .select("model", "n", "accuracy")


def forecast_accuracy_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model within each programme."""
    scored = scored_forecasts(spark, data_dir, ("course",))
    return EV.accuracy(scored, "truth", "predicted", ["model", "course"]) \
        .select("model", "course", "n", "n_correct", "accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 × 3 true-against-forecast counts per model, zero cells included."""
    return EV.confusion_matrix(scored_forecasts(spark, data_dir), "truth", "predicted", CLASSES, ["model"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with the summary rows."""
    return EV.classification_report(scored_forecasts(spark, data_dir), "truth", "predicted", ["model"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC curve per model and class from the forecast scores."""
    return EV.roc_curve(forecasts_with_truth(spark, data_dir), "truth", SCORE_COLUMNS, ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under each one-vs-rest ROC curve per model and class."""
    return EV.roc_auc(forecasts_with_truth(spark, data_dir), "truth", SCORE_COLUMNS, ["model"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every model on the students all models forecast.

    Per model and common student the latest forecast counts (ties to the
    greatest forecast id).
    """
    scored = scored_forecasts(spark, data_dir)
    n_models = scored.select("model").distinct().count()
    latest = Window.partitionBy("model", "id").orderBy(F.col("scored_at").desc(), F.col("forecast_id").desc())
    per_student = scored.withColumn("__r", F.row_number().over(latest)).filter("__r = 1")
    common = per_student.groupBy("id").agg(F.count(F.lit(1)).alias("__models")) \
        .filter(F.col("__models") == n_models).select("id")
    kept = per_student.join(common, "id", "left_semi")
    acc = EV.accuracy(kept, "truth", "predicted", ["model"]).select("model", "n", "accuracy")
    w = Window.orderBy(F.col("accuracy").desc(), F.col("model").asc())
    return acc.withColumn("rank", F.row_number().over(w).cast("int"))


def forecast_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model misses dropouts or raises false alarms, for either value of each student flag.

    Rows are counted per combination of flags first, so the flags are spread
    out over a few counts and not over every forecast.
    """
    scored = scored_forecasts(spark, data_dir, STUDENT_FLAGS)
    left, foretold = F.col("truth") == "Dropout", F.col("predicted") == "Dropout"
    combined = scored.groupBy("model", *STUDENT_FLAGS).agg(
        F.count_if(left).alias("n_dropouts"), F.count_if(left & ~foretold).alias("missed"),
        F.count_if(~left).alias("n_others"), F.count_if(~left & foretold).alias("alarms"))
    flags = F.inline(F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).cast("int").alias("value")) for c in STUDENT_FLAGS]))
    per_value = combined.select("model", "n_dropouts", "missed", "n_others", "alarms", flags) \
        .filter(F.col("value").isNotNull()).groupBy("model", "flag", "value") \
        .agg(*[F.sum(c).alias(c) for c in ("n_dropouts", "missed", "n_others", "alarms")])
    return per_value.select("model", "flag", "value", "n_dropouts", F.try_divide("missed", "n_dropouts").alias("missed_rate"),
                            "n_others", F.try_divide("alarms", "n_others").alias("false_alarm_rate"))


def calibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dropout probability that known outcomes bear out for each forecast's dropout score.

    Every model has its own curve, learned from its forecasts with a known
    outcome. The curves are saved for later forecasts next to the calibrated ones.
    """
    forecasts = unique_forecasts(spark, data_dir).select("forecast_id", "id", "model", "score_dropout")
    joined = forecasts.join(truth_by_id(spark, data_dir), "id", "left").withColumn("left", F.col("truth") == "Dropout").drop("truth")
    joined = materialize(spark, joined, new_location(spark, "forecasts_with_outcome"))
    curves = CB.fit_curves(joined, "model", "score_dropout", "left")
    materialize(spark, CB.curve_table(joined, curves, "model", "score_dropout", "p_dropout"), new_location(spark, "calibration_curves"))
    calibrated = CB.calibrate(joined, curves, "model", "score_dropout", "p_dropout").select("forecast_id", "id", "model", "p_dropout")
    return materialize(spark, calibrated, new_location(spark, "calibrated_forecasts"))


def coverage(forecasts: DataFrame, truth: DataFrame) -> DataFrame:
    """Per model: forecasts, copies, unknown students, missing labels, predictions and scores.

    ``forecasts`` may hold copies; its column ``copies`` says for how many
    delivered rows each row stands. ``truth`` has one row per known student.
    """
    delivered = forecasts.groupBy("model").agg(F.sum("copies").alias("n_rows"))
    joined = forecasts.dropDuplicates(["forecast_id"]).join(truth.withColumn("__known", F.lit(True)), "id", "left")
    no_score = F.greatest(*[F.col(c).isNull() for c in SCORE_COLUMNS.values()])
    stats = joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.count_if(F.col("__known").isNull()).alias("n_unknown_id"),
        F.count_if(F.col("__known").isNotNull() & F.col("truth").isNull()).alias("n_no_label"),
        F.count_if(F.col("predicted").isNull()).alias("n_null_predicted"),
        F.count_if(no_score).alias("n_null_scores"),
        F.count_distinct(F.when(F.col("truth").isNotNull(), F.col("id"))).alias("n_students"))
    return delivered.join(stats, "model").select(
        "model", "n_rows", (F.col("n_rows") - F.col("n_unique")).alias("n_copies"),
        "n_unknown_id", "n_no_label", "n_null_predicted", "n_null_scores", "n_students")


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the forecasts lack, per model.

    The table is written to the shared folder before it is returned, so it is
    there when the evaluation starts.
    """
    raw = read_table(spark, data_dir, "outcome_forecasts").withColumn("copies", F.lit(1))
    return materialize(spark, coverage(raw, truth_by_id(spark, data_dir)), new_location(spark, "forecast_coverage"))


# ---------------------------------------------------------------- equivalent SQL

_SCORED_CTE = f"""{CURRENT_CTE},
truth AS (SELECT id, {CLEAN_LABEL} AS truth, course FROM cur),
fc AS (SELECT * FROM outcome_forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY id) = 1),
scored AS (SELECT fc.*, t.truth, t.course FROM fc JOIN truth t USING (id)
           WHERE t.truth IS NOT NULL AND fc.predicted IS NOT NULL)"""

FORECAST_ACCURACY_SQL = f"""WITH {_SCORED_CTE}
SELECT model, count(*) AS n, avg(CASE WHEN predicted = truth THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY model"""

FORECAST_ACCURACY_BY_COURSE_SQL = f"""WITH {_SCORED_CTE}
SELECT model, course, count(*) AS n, count(*) FILTER (WHERE predicted = truth) AS n_correct,
       count(*) FILTER (WHERE predicted = truth) / count(*) AS accuracy
FROM scored GROUP BY model, course"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORED_CTE},
classes AS (SELECT unnest(['Dropout', 'Enrolled', 'Graduate']) AS c),
kept AS (SELECT * FROM scored WHERE truth IN ('Dropout', 'Enrolled', 'Graduate')
                               AND predicted IN ('Dropout', 'Enrolled', 'Graduate'))
SELECT m.model, a.c AS actual, p.c AS predicted, count(k.model) AS n
FROM (SELECT DISTINCT model FROM kept) m, classes a, classes p
LEFT JOIN kept k ON k.model = m.model AND k.truth = a.c AND k.predicted = p.c
GROUP BY m.model, a.c, p.c"""

ROC_AUC_SQL = f"""WITH {CURRENT_CTE},
truth AS (SELECT id, {CLEAN_LABEL} AS truth FROM cur),
fc AS (SELECT * FROM outcome_forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY id) = 1),
rows AS (SELECT fc.*, t.truth FROM fc JOIN truth t USING (id) WHERE t.truth IS NOT NULL),
long AS (
  SELECT model, 'Dropout' AS class, score_dropout AS score, truth = 'Dropout' AS pos FROM rows
  UNION ALL SELECT model, 'Enrolled', score_enrolled, truth = 'Enrolled' FROM rows
  UNION ALL SELECT model, 'Graduate', score_graduate, truth = 'Graduate' FROM rows
),
per AS (
  SELECT model, class, score, count(*) FILTER (WHERE pos AND score IS NOT NULL) AS p,
         count(*) FILTER (WHERE NOT pos AND score IS NOT NULL) AS q
  FROM long GROUP BY model, class, score
),
cum AS (
  SELECT *, sum(p) OVER (PARTITION BY model, class ORDER BY score DESC NULLS LAST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - p AS above
  FROM per
)
SELECT model, class, sum(p)::BIGINT AS n_pos, sum(q)::BIGINT AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(q) > 0
            THEN sum(CASE WHEN score IS NOT NULL THEN q * (2 * above + p) ELSE 0 END) / (2.0 * sum(p) * sum(q)) END AS auc
FROM cum GROUP BY model, class"""

COMPARE_MODELS_SQL = f"""WITH {_SCORED_CTE},
latest AS (SELECT * FROM scored
           QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY scored_at DESC, forecast_id DESC) = 1),
common AS (SELECT id FROM latest GROUP BY id
           HAVING count(*) = (SELECT count(DISTINCT model) FROM scored)),
acc AS (SELECT model, count(*) AS n, avg(CASE WHEN predicted = truth THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM latest WHERE id IN (SELECT id FROM common) GROUP BY model)
SELECT model, n, accuracy, row_number() OVER (ORDER BY accuracy DESC, model)::INTEGER AS rank FROM acc"""

FORECAST_COVERAGE_SQL = f"""WITH {CURRENT_CTE},
truth AS (SELECT id, {CLEAN_LABEL} AS truth FROM cur),
fc AS (SELECT * FROM outcome_forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY id) = 1),
raw AS (SELECT model, count(*) AS n_rows FROM outcome_forecasts GROUP BY model),
j AS (SELECT fc.*, t.truth, t.id IS NOT NULL AS known FROM fc LEFT JOIN truth t USING (id)),
s AS (
  SELECT model, count(*) AS n_unique, count(*) FILTER (WHERE NOT known) AS n_unknown_id,
         count(*) FILTER (WHERE known AND truth IS NULL) AS n_no_label,
         count(*) FILTER (WHERE predicted IS NULL) AS n_null_predicted,
         count(*) FILTER (WHERE score_dropout IS NULL OR score_enrolled IS NULL OR score_graduate IS NULL)
           AS n_null_scores,
         count(DISTINCT id) FILTER (WHERE truth IS NOT NULL) AS n_students
  FROM j GROUP BY model
)
SELECT model, n_rows, n_rows - n_unique AS n_copies, n_unknown_id, n_no_label, n_null_predicted,
       n_null_scores, n_students
FROM raw JOIN s USING (model)"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_SCORED_CTE},
sides AS (
  SELECT model, truth AS class, 1 AS is_true, (truth = predicted)::INTEGER AS hit, 0 AS is_pred FROM scored
  UNION ALL SELECT model, predicted, 0, 0, 1 FROM scored
),
c AS (SELECT model, class, sum(is_true) AS support, sum(hit) AS tp, sum(is_pred) AS n_pred
      FROM sides GROUP BY model, class),
m AS (SELECT model, class, support, tp,
             coalesce(tp / nullif(n_pred, 0), 0.0) AS precision, coalesce(tp / nullif(support, 0), 0.0) AS recall
      FROM c),
k AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m),
t AS (SELECT model, sum(support) AS total, sum(tp) AS correct, avg(precision) AS mp, avg(recall) AS mr,
             avg(f1) AS mf, sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf
      FROM k GROUP BY model)
SELECT model, 'class' AS row_type, class, precision, recall, f1, support::BIGINT AS support FROM k
UNION ALL SELECT model, 'accuracy', NULL, NULL, NULL, correct / total, total::BIGINT FROM t
UNION ALL SELECT model, 'macro avg', NULL, mp, mr, mf, total::BIGINT FROM t
UNION ALL SELECT model, 'weighted avg', NULL, wp / total, wr / total, wf / total, total::BIGINT FROM t"""

# Distinct scores highest first; keep the ends and every point where either
# cumulative count bends, then prepend the origin.
ROC_CURVE_SQL = f"""WITH {CURRENT_CTE},
truth AS (SELECT id, {CLEAN_LABEL} AS truth FROM cur),
fc AS (SELECT * FROM outcome_forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY id) = 1),
rows AS (SELECT fc.*, t.truth FROM fc JOIN truth t USING (id) WHERE t.truth IS NOT NULL),
long AS (
  SELECT model, 'Dropout' AS class, score_dropout AS score, truth = 'Dropout' AS pos FROM rows
  UNION ALL SELECT model, 'Enrolled', score_enrolled, truth = 'Enrolled' FROM rows
  UNION ALL SELECT model, 'Graduate', score_graduate, truth = 'Graduate' FROM rows
),
per AS (SELECT model, class, score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q
        FROM long WHERE score IS NOT NULL GROUP BY model, class, score),
tot AS (SELECT model, class, sum(p) AS np, sum(q) AS nq FROM per GROUP BY model, class HAVING sum(p) > 0 AND sum(q) > 0),
cum AS (SELECT per.model, per.class, score, np, nq,
               sum(p) OVER (PARTITION BY per.model, per.class ORDER BY score DESC) AS tps,
               sum(q) OVER (PARTITION BY per.model, per.class ORDER BY score DESC) AS fps
        FROM per JOIN tot USING (model, class)),
bends AS (SELECT *, lag(tps) OVER w AS tp0, lead(tps) OVER w AS tp2, lag(fps) OVER w AS fp0, lead(fps) OVER w AS fp2
          FROM cum WINDOW w AS (PARTITION BY model, class ORDER BY score DESC)),
kept AS (SELECT model, class, score AS threshold, fps / nq AS fpr, tps / np AS tpr FROM bends
         WHERE tp0 IS NULL OR tp2 IS NULL OR tp2 - 2 * tps + tp0 <> 0 OR fp2 - 2 * fps + fp0 <> 0
         UNION ALL SELECT model, class, NULL, 0.0, 0.0 FROM tot)
SELECT model, class, (row_number() OVER (PARTITION BY model, class ORDER BY threshold DESC NULLS FIRST) - 1)::INTEGER
       AS point, threshold, fpr, tpr
FROM kept"""


FORECAST_EQUITY_SQL = f"""WITH {CURRENT_CTE},
truth AS (SELECT {CLEAN_LABEL} AS truth, * FROM cur),
fc AS (SELECT * FROM outcome_forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY id) = 1),
scored AS (SELECT fc.model, fc.predicted, t.* FROM fc JOIN truth t ON fc.id = t.id
           WHERE t.truth IS NOT NULL AND fc.predicted IS NOT NULL),
flags AS (
""" + union_per_column("SELECT model, '{c}' AS flag, {c} AS value, truth = 'Dropout' AS left_early, "
                       "predicted = 'Dropout' AS foretold FROM scored WHERE {c} IS NOT NULL", STUDENT_FLAGS) + """
)
SELECT model, flag, value, count(*) FILTER (WHERE left_early) AS n_dropouts,
       avg(CASE WHEN foretold THEN 0.0 ELSE 1.0 END) FILTER (WHERE left_early) AS missed_rate,
       count(*) FILTER (WHERE NOT left_early) AS n_others,
       avg(CASE WHEN foretold THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT left_early) AS false_alarm_rate
FROM flags GROUP BY model, flag, value"""
