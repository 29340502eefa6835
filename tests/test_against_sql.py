"""Each job with an equivalent SQL statement gives the same rows as that query on DuckDB."""

from __future__ import annotations

import pytest

from tessera.plans import curation, distributions, forecasts, preparation, profiling, statistics
from tessera.streaming import batches, intake

from .sqlcheck import assert_same_rows, duck

CASES = [
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.missing_counts, profiling.MISSING_COUNTS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.crosstab, profiling.CROSSTAB_SQL),
    (profiling.crosstab_normalized, profiling.CROSSTAB_NORMALIZED_SQL),
    (profiling.describe, profiling.DESCRIBE_SQL),
    (profiling.head, profiling.HEAD_SQL),
    (profiling.dropout_rate_by_course, profiling.DROPOUT_RATE_BY_COURSE_SQL),
    (profiling.order_categories, profiling.ORDER_CATEGORIES_SQL),
    (profiling.decode_categories, profiling.DECODE_CATEGORIES_SQL),
    (profiling.applicant_shift, profiling.APPLICANT_SHIFT_SQL),
    (profiling.class_rates, profiling.CLASS_RATES_SQL),
    (profiling.cardinality, profiling.CARDINALITY_SQL),
    (profiling.profile_intake, profiling.PROFILE_INTAKE_SQL),
    (preparation.select_features, preparation.SELECT_FEATURES_SQL),
    (statistics.anova_f, statistics.ANOVA_F_SQL),
    (preparation.target_encode, preparation.TARGET_ENCODE_SQL),
    (preparation.standardize, preparation.STANDARDIZE_SQL),
    (preparation.index_labels, preparation.INDEX_LABELS_SQL),
    (preparation.index_labels_first_seen, preparation.INDEX_LABELS_FIRST_SEEN_SQL),
    (preparation.binarize_labels, preparation.BINARIZE_LABELS_SQL),
    (preparation.holdout_split, preparation.HOLDOUT_SPLIT_SQL),
    (preparation.balanced_weights, preparation.BALANCED_WEIGHTS_SQL),
    (forecasts.forecast_accuracy, forecasts.FORECAST_ACCURACY_SQL),
    (forecasts.forecast_accuracy_by_course, forecasts.FORECAST_ACCURACY_BY_COURSE_SQL),
    (forecasts.confusion_matrix, forecasts.CONFUSION_MATRIX_SQL),
    (forecasts.roc_auc, forecasts.ROC_AUC_SQL),
    (forecasts.classification_report, forecasts.CLASSIFICATION_REPORT_SQL),
    (forecasts.roc_curve, forecasts.ROC_CURVE_SQL),
    (forecasts.compare_models, forecasts.COMPARE_MODELS_SQL),
    (forecasts.forecast_coverage, forecasts.FORECAST_COVERAGE_SQL),
    (intake.stream_forecast_coverage, forecasts.FORECAST_COVERAGE_SQL),
    (forecasts.forecast_equity, forecasts.FORECAST_EQUITY_SQL),
    (distributions.histogram, distributions.HISTOGRAM_SQL),
    (curation.quarantine_enrollments, curation.QUARANTINE_ENROLLMENTS_SQL),
    (curation.quarantine_applicants, curation.QUARANTINE_APPLICANTS_SQL),
    (curation.curate_applicants, curation.CURATE_APPLICANTS_SQL),
    (batches.merge_enrollment_batches, batches.MERGE_ENROLLMENT_BATCHES_SQL),
    (intake.stream_weekly_intake, intake.STREAM_WEEKLY_INTAKE_SQL),
    (intake.stream_forecast_accuracy, intake.STREAM_FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_checked, job, sql):
    got = job(spark, sf_checked).toPandas()
    want = duck(sf_checked).sql(sql).df()
    assert_same_rows(got, want)
