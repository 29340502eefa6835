"""Structured Streaming jobs over landing intake records.

Each job reads a folder of landing Parquet files as a stream, keeps its
progress and state in a checkpoint under its work folder, and writes
through ``foreachBatch`` sinks whose output is tagged with the micro-batch
id. A batch replayed after a restart writes identical rows with the same
tag, and readers take each tag once, so a restart neither loses nor
double-counts rows. ``trigger(availableNow=True)`` processes everything
that has landed and stops; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import argmax_class, month_start, nan_to_null, week_start
from tessera.operators.versions import latest_per_key
from tessera.plans.common import load_roles, truth_by_id
from tessera.plans.curation import DOUBLE_FEATURES, rule_violations
from tessera.plans.forecasts import SCORE_COLUMNS, coverage
from tessera.plans.sql_common import CLEAN_LABEL, CURRENT_CTE
from tessera.sources import APPLICANTS_SCHEMA, ENROLLMENTS_SCHEMA, FORECASTS_SCHEMA, materialize, new_location, read_table

# A record landing more than this long after submission is late.
LATE_AFTER = "14 days"
# Landed files that one micro-batch takes, by their size. Every batch has a cost of its own, so small files share one.
BATCH_BYTES = 1 << 30


@dataclass
class StreamRun:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def landing_stream(spark: SparkSession, source_dir: str, schema: T.StructType, pattern: str,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` whose names match ``pattern``, oldest first, about ``batch_bytes`` at a time.

    What matches may also be a folder of Parquet files, as Spark writes a table.
    """
    if not set(pattern) & set("*?[{"):
        pattern = f"[{pattern[0]}]{pattern[1:]}"  # Spark streams one file only if a pattern finds it
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{source_dir}/{pattern}"))


def _run(query_builder, run: StreamRun) -> None:
    query = query_builder.option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append_tagged(path: str):
    """foreachBatch sink appending the batch's rows tagged with its batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return sink


def _read_tagged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by a tagged sink; a replayed batch's identical copy counts once."""
    try:
        return spark.read.parquet(path).distinct()
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- weekly intake

def stream_weekly_intake(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         pattern: str = "enrollments.parquet") -> DataFrame:
    """Applications per course and submission week, counting each student
    once by its first-landed version; late landings are counted apart.

    Each micro-batch logs the first-landed version of each of its ids with its
    batch id, so the stream keeps no state; per id the earliest logged version
    is the first landing, even if versions land out of order. Returns
    (course, week_start, n, n_late). Passing the ``work_dir`` of an earlier run
    resumes it.
    """
    run = StreamRun(work_dir or new_location(spark, "stream_weekly_intake"))
    src = landing_stream(spark, data_dir, ENROLLMENTS_SCHEMA, pattern)
    version = F.struct(
        F.col("ingested_at"), F.col("course"), week_start(F.col("submitted_at")).alias("week_start"),
        (F.col("ingested_at") > F.col("submitted_at") + F.expr(f"INTERVAL {LATE_AFTER}")).alias("late"))
    log = run.output("first_landings")

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("id").agg(F.min_by(version, F.col("ingested_at")).alias("first")).select("id", "first.*")
        _append_tagged(log)(firsts, batch_id)

    _run(src.writeStream.foreachBatch(sink), run)
    schema = "id bigint, ingested_at timestamp, course int, week_start date, late boolean, batch_id bigint"
    logged = _read_tagged(spark, log, T._parse_datatype_string(schema))
    per_id = logged.groupBy("id").agg(F.min_by(F.struct("course", "week_start", "late"), "ingested_at")
                                      .alias("f")).select("f.*")
    return per_id.groupBy("course", "week_start").agg(
        F.count_if(~F.col("late")).alias("n"), F.count_if(F.col("late")).alias("n_late"))


# ---------------------------------------------------------- monthly forecast accuracy

def stream_forecast_accuracy(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             pattern: str = "outcome_forecasts.parquet") -> DataFrame:
    """Monthly accuracy per forecast model, kept current as forecasts land.

    The stream logs the forecasts themselves; copies, also those of a replayed
    batch, count once when the log is read, and the truth is joined then. So a
    label that lands after its forecast still counts, and neither order nor
    restarts matter. The result is written next to the log.
    """
    run = StreamRun(work_dir or new_location(spark, "stream_forecast_accuracy"))
    columns = ["forecast_id", "id", "model", "predicted", "scored_at"]
    log = run.output("forecasts")
    _run(landing_stream(spark, data_dir, FORECASTS_SCHEMA, pattern).select(*columns).writeStream.foreachBatch(_append_tagged(log)), run)
    schema = "forecast_id bigint, id bigint, model string, predicted string, scored_at timestamp, batch_id bigint"
    forecasts = _read_tagged(spark, log, T._parse_datatype_string(schema)).dropDuplicates(["forecast_id"])
    counted = forecasts.join(truth_by_id(spark, data_dir), "id").filter(F.col("truth").isNotNull() & F.col("predicted").isNotNull())
    monthly = counted.groupBy("model", month_start(F.col("scored_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("truth")).alias("n_correct"))
    return materialize(spark, monthly.withColumn("accuracy", F.col("n_correct") / F.col("n")),
                       new_location(spark, "accuracy", run.output("results")))


# ---------------------------------------------------------------- forecast coverage

def stream_forecast_coverage(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             pattern: str = "outcome_forecasts.parquet") -> DataFrame:
    """What the forecasts lack per model, kept current as they land.

    Each micro-batch logs its distinct forecasts and how many copies of each it
    held. Students are looked up when the log is read, so a record that lands
    after its forecast counts, and neither order nor restarts matter. Each run
    takes what has landed and writes the table anew next to the log.
    """
    run = StreamRun(work_dir or new_location(spark, "stream_forecast_coverage"))
    columns = ["forecast_id", "id", "model", "predicted", *SCORE_COLUMNS.values()]
    log = run.output("forecasts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append_tagged(log)(batch.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")), batch_id)

    landed = landing_stream(spark, data_dir, FORECASTS_SCHEMA, pattern) \
        .withColumns({c: nan_to_null(F.col(c)) for c in SCORE_COLUMNS.values()})
    _run(landed.writeStream.foreachBatch(sink), run)
    schema = ("forecast_id bigint, id bigint, model string, predicted string, score_dropout double, score_enrolled double, "
              "score_graduate double, copies bigint, batch_id bigint")
    logged = _read_tagged(spark, log, T._parse_datatype_string(schema))
    return materialize(spark, coverage(logged, truth_by_id(spark, data_dir)), new_location(spark, "coverage", run.output("results")))


# --------------------------------------------------------------- applicant scoring

def stream_applicant_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                             work_dir: str | None = None, pattern: str = "applicants.parquet") -> DataFrame:
    """Score applicants as their records land, with a saved outcome model.

    Each micro-batch keeps the latest version per id, applies the curation
    rules and scores the valid ones; every version is logged with its
    validity and batch id. The result keeps, per id, the latest logged
    version, and only when it was valid.
    """
    from tessera.plans.scoring import OutcomeModel, fit_outcome_model
    if model_dir is None:
        model_dir = new_location(spark, "outcome_model")
        fit_outcome_model(spark, data_dir).save(model_dir)
    model = OutcomeModel.load(spark, model_dir)
    roles = load_roles(spark, data_dir)
    codes = read_table(spark, data_dir, "code_labels")
    run = StreamRun(work_dir or new_location(spark, "stream_applicant_scoring"))
    log = run.output("scored_versions")
    src = landing_stream(spark, data_dir, APPLICANTS_SCHEMA, pattern)

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch).withColumns({c: F.when(F.isnan(c), None).otherwise(F.col(c))
                                                    for c in DOUBLE_FEATURES})
        # Written, since every rule reads the versions, and both the valid and the invalid ones need the verdict.
        latest = materialize(spark, latest, new_location(spark, "latest", run.output("checked")))
        bad = rule_violations(latest, codes, roles.categorical).select("id", "ingested_at").distinct() \
            .withColumn("__bad", F.lit(True))
        bad = materialize(spark, bad, new_location(spark, "invalid", run.output("checked")))
        checked = latest.join(bad, ["id", "ingested_at"], "left").withColumn("valid", F.col("__bad").isNull())
        scored = model.score(checked.filter("valid"), keep=("id", "ingested_at"))
        invalid = checked.filter(~F.col("valid")).select(
            "id", "ingested_at", F.lit(None).cast("string").alias("predicted"),
            *[F.lit(None).cast("double").alias(c) for c in ("p_dropout", "p_enrolled", "p_graduate")])
        out = scored.withColumn("valid", F.lit(True)).unionByName(invalid.withColumn("valid", F.lit(False)))
        _append_tagged(log)(out, batch_id)

    _run(src.writeStream.foreachBatch(sink), run)
    schema = ("id bigint, ingested_at timestamp, predicted string, p_dropout double, p_enrolled double, "
              "p_graduate double, valid boolean, batch_id bigint")
    versions = _read_tagged(spark, log, T._parse_datatype_string(schema)).drop("batch_id").distinct()
    current = latest_per_key(versions).filter("valid")
    probs = [F.col("p_dropout"), F.col("p_enrolled"), F.col("p_graduate")]
    return current.select("id", argmax_class(probs).alias("predicted"), "p_dropout", "p_enrolled",
                          "p_graduate", "ingested_at")



# ---------------------------------------------------------------- equivalent SQL

STREAM_WEEKLY_INTAKE_SQL = """WITH firsts AS (
  SELECT * FROM enrollments QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1
)
SELECT course, CAST(date_trunc('week', submitted_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) FILTER (WHERE ingested_at <= submitted_at + INTERVAL 14 DAY) AS n,
       count(*) FILTER (WHERE ingested_at > submitted_at + INTERVAL 14 DAY) AS n_late
FROM firsts GROUP BY 1, 2"""

STREAM_FORECAST_ACCURACY_SQL = f"""WITH {CURRENT_CTE},
truth AS (SELECT id, {CLEAN_LABEL} AS truth FROM cur),
fc AS (SELECT * FROM outcome_forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY id) = 1),
scored AS (SELECT fc.*, t.truth FROM fc JOIN truth t USING (id)
           WHERE t.truth IS NOT NULL AND fc.predicted IS NOT NULL)
SELECT model, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE predicted = truth) AS n_correct,
       count(*) FILTER (WHERE predicted = truth) / count(*) AS accuracy
FROM scored GROUP BY 1, 2"""
