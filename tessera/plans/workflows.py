"""End-to-end outcome studies: three presets of one preparation, modelling
and evaluation flow.

Each study splits first (so holdout labels never reach a fitted state),
prepares features on training rows, fits three classifiers and evaluates
them on the holdout. Besides the model comparison it returns, a study
writes every intermediate result table (collinearity, components,
confusion matrices, reports, curves, importances) to a fresh folder under
the shared checkpoint directory, where a reader can inspect them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import CLASSES, class_index
from tessera.operators import distributions as D
from tessera.operators import evaluate as EV
from tessera.operators import features as FT
from tessera.operators import models as M
from tessera.operators import reduce as R
from tessera.operators import stats as ST
from tessera.operators.stats import vif_table
from tessera.operators.matrix import correlation_table, moments
from tessera.operators.profile import distinct_counts, to_long
from tessera.plans.common import BINARY_LEVELS, Roles, complete_rows, labelled_enrollments, load_roles, with_split
from tessera.sources import materialize, new_location

VARIANCE_KEPT = 0.95
SCORES = {c: f"p_{c.lower()}" for c in CLASSES}
RATE_MARKERS = tuple(f"_{c}" for c in CLASSES)


@dataclass
class Study:
    """Named result tables of one study run, and where they were written."""

    name: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    location: str | None = None


def _split_rows(spark: SparkSession, data_dir: str):
    roles = load_roles(spark, data_dir)
    rows = complete_rows(labelled_enrollments(spark, data_dir), roles.numeric) \
        .select("id", "label", *roles.numeric, *roles.categorical)
    rows = materialize(spark, with_split(rows), new_location(spark, "study_rows"))
    train = rows.filter(F.col("split") == "train").drop("split")
    holdout = rows.filter(F.col("split") == "holdout").drop("split")
    return roles, train, holdout


def _multilevel(train: DataFrame, categorical) -> tuple[list[str], list[str]]:
    counts = {r.column_name: r.n_distinct for r in distinct_counts(train, list(categorical)).collect()}
    many = [c for c in categorical if counts.get(c, 0) > BINARY_LEVELS]
    two = [c for c in categorical if counts.get(c, 0) <= BINARY_LEVELS]
    return many, two


def _evaluate(spark: SparkSession, study: Study, predictions: dict[str, DataFrame], with_roc: bool) -> DataFrame:
    """Accuracy, confusion matrices and reports (and ROC) of every model's holdout predictions."""
    tagged = None
    for name, df in predictions.items():
        cols = ["id", "label", "predicted"] + ([*SCORES.values()] if with_roc and "p_dropout" in df.columns else [])
        t = df.select(F.lit(name).alias("model"), *cols)
        if with_roc:
            for c in SCORES.values():
                if c not in t.columns:
                    t = t.withColumn(c, F.lit(None).cast("double"))
        tagged = t if tagged is None else tagged.unionByName(t)
    tagged = materialize(spark, tagged, f"{study.location}/predictions")
    study.tables["confusion_matrix"] = EV.confusion_matrix(tagged, "label", "predicted", CLASSES, ["model"])
    study.tables["classification_report"] = EV.classification_report(tagged, "label", "predicted", ["model"])
    if with_roc:
        scored = tagged.filter(F.col("p_dropout").isNotNull())
        study.tables["roc_curve"] = EV.roc_curve(scored, "label", SCORES, ["model"])
        study.tables["roc_auc"] = EV.roc_auc(scored, "label", SCORES, ["model"])
    acc = EV.accuracy(tagged, "label", "predicted", ["model"])
    return acc.select("model", F.col("n").alias("n_holdout"), "accuracy")


def _save(spark: SparkSession, study: Study, comparison: DataFrame) -> DataFrame:
    for name, df in study.tables.items():
        materialize(spark, df, f"{study.location}/{name}")
    return materialize(spark, comparison, f"{study.location}/model_comparison")


def encoded_and_scaled(spark: SparkSession, roles: Roles, train: DataFrame, holdout: DataFrame, location: str):
    """Class rates in place of many-level categoricals, then every feature standardised, all learned from ``train``.

    Returns the feature names, the two-level categoricals, the encoded training
    rows before scaling, and both sets of rows after it.
    """
    many, two = _multilevel(train, roles.categorical)
    encoder = FT.fit_target_encoder(train, many, "label", CLASSES)
    names = [*roles.numeric, *encoder.encoded_columns()]
    raw = encoder.transform(train, fill_unseen=True).select("id", "label", *names, *two)
    raw = materialize(spark, raw, f"{location}/train_encoded")  # scaling what is written costs no join
    scaler = FT.fit_scaler(raw, names)
    scaled = scaler.transform(raw, names)
    unseen = scaler.transform(encoder.transform(holdout, fill_unseen=True), names).select("id", "label", *names)
    return names, two, raw, scaled, unseen


def weighted_models(train: DataFrame, holdout: DataFrame, names: list[str]):
    """The forest, and the holdout predictions of three models with balanced class weights."""
    weighted = FT.with_balanced_weights(train, "label")
    fits = {"logistic": M.logistic_regression, "decision_tree": M.decision_tree, "random_forest": M.random_forest}
    # Trees are fitted in a few tasks each, so the models share the cores.
    with ThreadPool(len(fits)) as pool:
        waiting = {name: pool.apply_async(inheritable_thread_target(partial(fit, weighted, names, "label", weight="weight")))
                   for name, fit in fits.items()}
        fitted = {name: one.get() for name, one in waiting.items()}
    return fitted["random_forest"], {name: model.predict(holdout, keep=["id", "label"]) for name, model in fitted.items()}


def component_frames(spark: SparkSession, pca: R.PCAModel, k: int, train: DataFrame, holdout: DataFrame, location: str):
    """The names of ``k`` components, and both sets of rows by them.

    They are written, so that the models, which read them several times each, don't encode and project every row again.
    """
    names = [f"PC{i}" for i in range(1, k + 1)]
    tr, ho = (materialize(spark, pca.transform(rows, k).select("id", "label", *names), f"{location}/{part}_components")
              for part, rows in (("train", train), ("holdout", holdout)))
    return names, tr, ho


def workflow_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric-only study: scale, collinearity, 95% components, three unweighted models."""
    study = Study("workflow_baseline")
    study.location = new_location(spark, study.name, out_dir)
    roles, train, holdout = _split_rows(spark, data_dir)
    numeric = list(roles.numeric)
    scaler = FT.fit_scaler(train, numeric)
    scaled_train = scaler.transform(train, numeric).select("id", "label", *numeric)
    collinearity = moments(scaled_train, numeric)
    study.tables["correlation_matrix"] = correlation_table(spark, collinearity)
    study.tables["vif"] = vif_table(spark, collinearity)
    pca = R.fit_pca(train, numeric, scale=True)
    k = pca.kept_for(VARIANCE_KEPT)
    study.tables["explained_variance"] = pca.explained_variance(spark, k)
    names, tr, ho = component_frames(spark, pca, k, train, holdout, study.location)
    ovr = M.one_vs_rest(tr, names, "label")
    tree = M.decision_tree(tr, names, "label")
    forest = M.random_forest(tr, names, "label")
    study.tables["forest_importance"] = M.feature_importance(spark, forest)
    preds = {"one_vs_rest": ovr.predict(ho, keep=["id", "label"]),
             "decision_tree": tree.predict(ho, keep=["id", "label"], with_probabilities=False),
             "random_forest": forest.predict(ho, keep=["id", "label"], with_probabilities=False)}
    comparison = _evaluate(spark, study, preds, with_roc=False)
    return _save(spark, study, comparison)


def workflow_encoded(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale numerics, target-encode many-level categoricals, three centred
    components, three class-weighted models, evaluation with ROC."""
    study = Study("workflow_encoded")
    study.location = new_location(spark, study.name, out_dir)
    roles, train, holdout = _split_rows(spark, data_dir)
    numeric = list(roles.numeric)
    many, _ = _multilevel(train, roles.categorical)
    scaler = FT.fit_scaler(train, numeric)
    encoder = FT.fit_target_encoder(train, many, "label", CLASSES)

    def prepare(df: DataFrame) -> DataFrame:
        return encoder.transform(scaler.transform(df, numeric), fill_unseen=True)

    enc_cols = numeric + encoder.encoded_columns()
    tr_enc = materialize(spark, prepare(train).select("id", "label", *enc_cols), f"{study.location}/train_encoded")
    ho_enc = prepare(holdout).select("id", "label", *enc_cols)
    collinearity = moments(tr_enc, enc_cols)
    study.tables["correlation_matrix"] = correlation_table(spark, collinearity)
    study.tables["vif"] = vif_table(spark, collinearity)
    pca = R.fit_pca(tr_enc, enc_cols, scale=False, known=collinearity)
    study.tables["explained_variance"] = pca.explained_variance(spark, 3)
    names, tr, ho = component_frames(spark, pca, 3, tr_enc, ho_enc, study.location)
    forest, preds = weighted_models(tr, ho, names)
    study.tables["forest_importance"] = M.feature_importance(spark, forest)
    comparison = _evaluate(spark, study, preds, with_roc=True)
    return _save(spark, study, comparison)


def workflow_ranked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode, scale, rank features, class distributions, collinearity,
    95% components with loadings, three class-weighted models, full evaluation."""
    study = Study("workflow_ranked")
    study.location = new_location(spark, study.name, out_dir)
    roles, train, holdout = _split_rows(spark, data_dir)
    enc_cols, two, tr_raw, tr_enc, ho_enc = encoded_and_scaled(spark, roles, train, holdout, study.location)

    # Features of more than two values are ranked by ANOVA, all others by their correlation with the class.
    levels = {row["column_name"]: row["n_distinct"] for row in distinct_counts(tr_enc, enc_cols).collect()}
    several = [c for c in enc_cols if levels[c] > 2]
    anova = ST.anova_f(tr_enc, several, "label")
    biserial = ST.point_biserial(tr_enc.withColumn("__y", class_index(F.col("label"))),
                                 [*two, *(c for c in enc_cols if levels[c] <= 2)], "__y")
    ranking = ST.rank_features(anova, biserial)
    study.tables["feature_ranking"] = ranking
    top = [r.feature for r in ST.top_features(ranking.filter(F.col("method") == "anova"), "score", k=9,
                                              exclude_substrings=RATE_MARKERS).collect()]
    long_df = to_long(tr_raw, top, ids=["label"]).withColumnRenamed("label", "class")
    study.tables["class_distribution"] = D.class_distribution(long_df, ["feature", "class"], points=100)
    collinearity = moments(tr_enc, enc_cols)
    study.tables["correlation_matrix"] = correlation_table(spark, collinearity)
    study.tables["vif"] = vif_table(spark, collinearity)
    pca = R.fit_pca(tr_enc, enc_cols, scale=False, known=collinearity)
    k = pca.kept_for(VARIANCE_KEPT)
    study.tables["explained_variance"] = pca.explained_variance(spark, k)
    loadings = pca.loadings(spark, k)
    study.tables["pca_loadings"] = loadings
    study.tables["top_loadings"] = R.top_loadings(loadings)
    study.tables["pca_feature_importance"] = R.loading_importance(loadings)
    names, tr, ho = component_frames(spark, pca, k, tr_enc, ho_enc, study.location)
    forest, preds = weighted_models(tr, ho, names)
    study.tables["forest_importance"] = M.feature_importance(spark, forest)
    comparison = _evaluate(spark, study, preds, with_roc=True)
    saved = _save(spark, study, comparison)
    return saved.select("model", "n_holdout", F.lit(k).cast("int").alias("n_components"), "accuracy")
