"""Activity and recency models on the labelled customer table.

The labelled, split customer table is written to the shared working folder
and read back before any fitting, which cuts the lineage of the feature
pipeline: every fit, score and explanation reads that table, and a lost
executor recomputes from it rather than from the order lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillwise.functions import metrics
from refillwise.models import binned, boosting, tuning
from refillwise.models.background import background_shap
from refillwise.models.boosting import FittedTrees
from refillwise.operators import customers as cust
from refillwise.operators import filters, scaling, splits
from refillwise.plans.datasets import (feature_columns, model_table, stored,
                                       training_table)
from refillwise.plans.frames import CUSTOMER_LINE_COLUMNS, RefillFrames
from refillwise.session import work_dir
from refillwise.sources.sinks import (read_splits, write_predictions,
                                      write_splits)
from refillwise.sources.tables import (ARTICLES, MOLECULES, ORDER_LINES,
                                       read_articles, read_molecules,
                                       read_order_lines, table_versions)


class ActivityStudy:
    """The written customer table with its splits, and models fitted on it."""

    def __init__(self, spark: SparkSession, fr: RefillFrames,
                 out_dir: str | None = None, label: str = "active_flag"):
        self.spark = spark
        self.out_dir = out_dir or work_dir(spark, "activity")
        self.label = label
        table = stored(model_table(training_table(fr.materialized(keep=CUSTOMER_LINE_COLUMNS))))
        labelled = table.join(splits.split_by_customer(table), "cust_no")
        self.splits_path = f"{self.out_dir}/splits"
        write_splits(labelled, self.splits_path, "parquet")
        self.table = read_splits(spark, self.splits_path, labelled.schema, "parquet")
        self.features = feature_columns(self.table, {"split"})

    def rows(self, *names: str) -> DataFrame:
        return self.table.where(F.col("split").isin(*names))

    def part(self, *names: str) -> DataFrame:
        return boosting.assemble(self.rows(*names), self.features)

    def fit(self, **params) -> FittedTrees:
        model = boosting.classifier(self.label, **params).fit(boosting.for_fitting(self.part("train")))
        return FittedTrees(self.spark, model, self.features)

    def score(self, fitted: FittedTrees, *names: str) -> DataFrame:
        scored = boosting.probability_of_one(fitted.model.transform(self.part(*names)))
        return scored.select("cust_no", "split", F.col(self.label).cast("int")
                             .alias(self.label), "probability_reorder")


# Fitted studies are kept per session and state of the input files, so the
# reports of one model (scores, importance, curves, explanations) share a
# single fit, and changed tables are studied anew.
_STUDIES: dict[tuple, ActivityStudy] = {}
_FITS: dict[tuple, FittedTrees] = {}


def input_key(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId,
            table_versions(spark, data_dir, ORDER_LINES, ARTICLES, MOLECULES))


def study(spark: SparkSession, data_dir: str) -> ActivityStudy:
    key = input_key(spark, data_dir)
    if key not in _STUDIES:
        _STUDIES[key] = ActivityStudy(spark, RefillFrames.load(spark, data_dir))
    return _STUDIES[key]


def default_fit(st: ActivityStudy) -> FittedTrees:
    """The classifier with default settings, saved under the study's folder."""
    key = (st.spark.sparkContext.applicationId, st.splits_path)
    if key not in _FITS:
        fitted = st.fit()
        fitted.model.save(f"{st.out_dir}/default_model")
        _FITS[key] = fitted
    return _FITS[key]


def flags(scored: DataFrame, threshold: float = 0.7) -> DataFrame:
    p = F.col("probability_reorder")
    return scored.withColumns({
        "flag_reorder": (p >= threshold).cast("int"),
        "prediction": (p > 0.5).cast("int"),
    })


def train_activity_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation customers scored by the default boosted classifier."""
    st = study(spark, data_dir)
    return flags(st.score(default_fit(st), "validation")).select(
        "cust_no", "active_flag", F.col("probability_reorder").alias("probability"))


def score_reorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study(spark, data_dir)
    return flags(st.score(default_fit(st), "test")).select(
        "cust_no", "active_flag", "probability_reorder", "flag_reorder", "prediction")


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study(spark, data_dir)
    return boosting.feature_importance(spark, default_fit(st))


def round_metrics(margins: DataFrame, label: str, group_cols: list[str]) -> DataFrame:
    """Log loss, error at 0.5 and exact AUC per group of per-row margins.

    The margins are worked out once; all three values come from the stored
    counts of each label per distinct margin.
    """
    counts = stored(metrics.score_counts(margins, label, "margin", group_cols), "margin-counts")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_s")))
    pos, neg = F.col("_pos"), F.col("_neg")
    loss = pos * metrics.log_loss(F.lit(1.0), p) + neg * metrics.log_loss(F.lit(0.0), p)
    losses = counts.groupBy(*group_cols).agg(
        F.try_divide(F.sum(loss), F.sum(pos + neg)).alias("logloss"),
        F.try_divide(F.sum(F.when(p > 0.5, neg).otherwise(pos)), F.sum(pos + neg)).alias("error"))
    return losses.join(metrics.auc_of_counts(counts, group_cols).select(*group_cols, "auc"), group_cols)


def learning_curve(st: ActivityStudy, fitted: FittedTrees) -> DataFrame:
    rows = st.table.where(F.col("split").isin("train", "validation"))
    m = fitted.margins_frame(rows, ["split", st.label], cumulative=True)
    out = round_metrics(m, st.label, ["round", "split"])
    return out.select("round", F.col("split").alias("set"), "logloss", "error", "auc")


def learning_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study(spark, data_dir)
    return learning_curve(st, default_fit(st))


def shap_values(st: ActivityStudy, fitted: FittedTrees) -> DataFrame:
    test = st.table.where(F.col("split") == "test")
    return fitted.shap_frame(test, "cust_no")


def shap_summary(values: DataFrame) -> DataFrame:
    """Features ranked by mean absolute Shapley value."""
    mean_abs = values.groupBy("feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    rank = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return mean_abs.select(F.row_number().over(rank).cast("int").alias("rank"),
                           "feature", "mean_abs_shap")


def shap_dependence(values: DataFrame, summary: DataFrame) -> DataFrame:
    top = summary.where(F.col("rank") == 1).select("feature")
    return values.join(F.broadcast(top), "feature").select(
        "cust_no", "feature", "feature_value", "shap_value")


def shap_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study(spark, data_dir)
    return shap_values(st, default_fit(st))


def shap_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study(spark, data_dir)
    return shap_summary(shap_values(st, default_fit(st)))


def shap_dependence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study(spark, data_dir)
    values = shap_values(st, default_fit(st)).persist()
    return shap_dependence(values, shap_summary(values))


def shap_background_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions to each test customer's margin, measured against all train customers."""
    st = study(spark, data_dir)
    return background_shap(default_fit(st), st.rows("test"), st.rows("train"))


# --- tuning -----------------------------------------------------------------

_TRIALS: dict[tuple, DataFrame] = {}


def search_trials(st: ActivityStudy, n_trials: int = 50, seed: int = 42) -> DataFrame:
    """Seeded 50-trial search, written under the study folder and reused."""
    key = (st.spark.sparkContext.applicationId, st.splits_path, n_trials, seed)
    if key not in _TRIALS:
        trials = tuning.tune_holdout(st.spark, st.rows("train"), st.rows("validation"), st.features,
                                     st.label, tuning.sample_space(n_trials, seed))
        _TRIALS[key] = save_trials(st, trials, "trials_search")
    return _TRIALS[key]


def save_trials(st: ActivityStudy, trials: DataFrame, name: str) -> DataFrame:
    path = f"{st.out_dir}/{name}-{uuid.uuid4().hex[:12]}"
    trials.coalesce(1).write.parquet(path)
    return st.spark.read.parquet(path)


def save_best(st: ActivityStudy, trials: DataFrame, name: str, train: DataFrame | None = None,
              features: list[str] | None = None) -> FittedTrees:
    """Refit the winning trial on the train customers and save its trees.

    ``train`` and ``features`` replace those of the study.
    """
    train = st.rows("train") if train is None else train
    features = features or st.features
    sample = binned.Sample.draw(train.withColumn("fold", F.lit(0)), features, st.label)
    ensemble, = binned.fit_each(st.spark, sample, [(tuning.best_settings(trials), None)])
    binned.save_ensemble(st.spark, ensemble, features, f"{st.out_dir}/{name}-{uuid.uuid4().hex[:12]}")
    return FittedTrees(st.spark, None, features, ensemble=ensemble)


def tune_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of 50 random settings; the best is refitted and saved."""
    st = study(spark, data_dir)
    trials = search_trials(st)
    save_best(st, trials, "best_of_search")
    return trials


def tune_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of a grid of 108 settings; the best is refitted and saved."""
    st = study(spark, data_dir)
    trials = save_trials(st, tuning.tune_holdout(spark, st.rows("train"), st.rows("validation"),
                                                 st.features, st.label), "trials_grid")
    save_best(st, trials, "best_of_grid")
    return trials.drop("trial")


def tune_cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUC of a grid of 243 settings over three folds of the train customers."""
    st = study(spark, data_dir)
    trials = save_trials(st, tuning.tune_cv(spark, st.rows("train"), st.features, st.label), "trials_cv")
    save_best(st, trials, "best_of_folds")
    return trials.drop("trial")


def split_metrics(st: ActivityStudy, fitted: FittedTrees, names=("validation", "test")) -> DataFrame:
    """Accuracy at 0.5 and exact AUC of a model on each named split."""
    rows = st.table.where(F.col("split").isin(*names))
    m = stored(fitted.margins_frame(rows, ["split", st.label]), "margins")
    y = F.col(st.label).cast("int")
    acc = m.groupBy("split").agg(F.avg(((F.col("margin") > 0).cast("int") == y)
                                       .cast("double")).alias("accuracy"))
    auc = metrics.roc_auc(m.withColumn("_y", y), "_y", "margin", ["split"])
    both = acc.join(auc.select("split", F.col("auc").alias("roc_auc")), "split")
    return both.unpivot("split", ["accuracy", "roc_auc"], "metric", "value")


def activity_model_run(spark: SparkSession, data_dir: str, segment: str | None = None,
                       product_type: str | None = None, n_trials: int = 50,
                       seed: int = 42) -> DataFrame:
    """Features, labels, split, seeded search, refit, report and explanations.

    Writes the splits, the tuning trials and the test SHAP summary under a
    fresh folder in the shared working folder.
    """
    lines = filters.filter_segment(read_order_lines(spark, data_dir), segment)
    if product_type:
        lines = filters.exclude_product_type_customers(lines, product_type)
    fr = RefillFrames(lines, read_articles(spark, data_dir), read_molecules(spark, data_dir))
    if segment is None and not product_type:
        st = study(spark, data_dir)
    else:
        st = ActivityStudy(spark, fr)
    trials = search_trials(st, n_trials, seed)
    fitted = save_best(st, trials, "best_of_search")
    summary = shap_summary(shap_values(st, fitted))
    summary.write.mode("overwrite").parquet(f"{st.out_dir}/shap_summary_best")
    return split_metrics(st, fitted)


def activity_model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_model_run(spark, data_dir)


def reorder_scoring_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers' reorder probability and flag; writes predictions
    (CSV, no vectors) and the top-10 feature importance."""
    st = study(spark, data_dir)
    fitted = default_fit(st)
    scored = flags(st.score(fitted, "test")).select(
        "cust_no", "active_flag", "probability_reorder", "flag_reorder")
    write_predictions(scored, f"{st.out_dir}/reorder_predictions")
    boosting.feature_importance(spark, fitted).write.mode("overwrite") \
        .parquet(f"{st.out_dir}/feature_importance")
    schema = "cust_no bigint, active_flag int, probability_reorder double, flag_reorder int"
    return spark.read.schema(schema).option("header", True) \
        .csv(f"{st.out_dir}/reorder_predictions")


# --- components ---------------------------------------------------------------

def best_round(values: dict[int, float], patience: int = 10, higher: bool = True) -> int:
    """Round kept by early stopping: stop once ``patience`` rounds pass
    without improvement and keep the best round seen."""
    best_r, best_v = None, None
    for r in sorted(values):
        v = values[r]
        if v is None:
            continue
        if best_v is None or (v > best_v if higher else v < best_v):
            best_r, best_v = r, v
        elif r - best_r >= patience:
            break
    return best_r or max(values)


def component_table(st: ActivityStudy, n_components: int = 7) -> tuple[DataFrame, list[str]]:
    """All customers' leading principal components, written and read back, and their names.

    The scaler and the components are fitted on train customers only.
    """
    stats = scaling.fit_standardizer(st.rows("train"), st.features)
    z = scaling.standardize(st.table, st.features, stats)
    pca = scaling.fit_pca(z.where(F.col("split") == "train"), st.features)
    k = min(n_components, len(st.features))
    projected = scaling.project(z, pca, ["cust_no", "split", st.label], k)
    path = f"{st.out_dir}/components-{uuid.uuid4().hex[:12]}"
    write_splits(projected, path, "parquet")
    return read_splits(st.spark, path, projected.schema, "parquet"), [f"PC{j + 1}" for j in range(k)]


def train_on_components(st: ActivityStudy, n_components: int = 7,
                        patience: int = 10) -> tuple[DataFrame, int]:
    """Classifier on the leading principal components of the train split.

    The number of trees is chosen by validation AUC with early stopping.
    """
    projected, pcs = component_table(st, n_components)
    train = boosting.assemble(projected.where(F.col("split") == "train"), pcs)
    fitted = FittedTrees(st.spark, boosting.classifier(st.label).fit(boosting.for_fitting(train)), pcs)
    val = projected.where(F.col("split") == "validation")
    m = fitted.margins_frame(val, [st.label], cumulative=True)
    counts = stored(metrics.score_counts(m, st.label, "margin", ["round"]), "margin-counts")
    auc = metrics.auc_of_counts(counts, ["round"]).collect()
    rounds = best_round({r["round"]: r["auc"] for r in auc}, patience)
    scored = fitted.first_trees(rounds).margins_frame(
        projected.where(F.col("split").isin("validation", "test")), ["cust_no", "split", st.label])
    scored = scored.select(
        "cust_no", "split", F.col(st.label).cast("int").alias(st.label),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability_reorder"),
        F.lit(rounds).alias("trees"))
    return scored, rounds


def train_on_components_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation customers scored by the model on seven components."""
    scored, _ = train_on_components(study(spark, data_dir))
    return scored.where(F.col("split") == "validation").select(
        "cust_no", "active_flag", F.col("probability_reorder").alias("probability"))


def component_model_selection(st: ActivityStudy, n_components: int = 7, grid: list[dict] | None = None,
                              fold_grid: dict | None = None) -> DataFrame:
    """Choose a classifier on principal components, then score and explain test customers.

    The winner of the hold-out grid and that of the cross-validated grid meet
    on the validation customers; the better one is refitted. Returns each test
    customer's probability and flag with the component that moved it most and
    that component's contribution to the log-odds. The splits, all trials, the
    chosen trees and the ranking of components are kept in the study's folder.
    """
    table, pcs = component_table(st, n_components)
    train, validation, test = (table.where(F.col("split") == s) for s in ("train", "validation", "test"))
    held_out = save_trials(st, tuning.tune_holdout(st.spark, train, validation, pcs, st.label, grid),
                           "component_trials_grid")
    folds = save_trials(st, tuning.tune_cv(st.spark, train, pcs, st.label, fold_grid), "component_trials_cv")
    finalists = [tuning.best_settings(held_out), tuning.best_settings(folds)]
    final = save_trials(st, tuning.tune_holdout(st.spark, train, validation, pcs, st.label, finalists),
                        "component_finalists")
    fitted = save_best(st, final, "best_on_components", train, pcs)
    path = f"{st.out_dir}/component_shap-{uuid.uuid4().hex[:12]}"
    fitted.shap_frame(test).write.parquet(path)
    values = st.spark.read.parquet(path)
    shap_summary(values).write.parquet(f"{path}-summary")
    strongest = F.max_by(F.struct("feature", "shap_value"), F.struct(F.abs("shap_value"), "feature"))
    explained = values.groupBy("cust_no").agg(F.max("margin").alias("margin"), strongest.alias("top"))
    scored = test.join(explained, "cust_no").withColumn("probability_reorder", 1 / (1 + F.exp(-F.col("margin"))))
    return flags(scored).select("cust_no", F.col(st.label).cast("int").alias(st.label), "probability_reorder",
                                "flag_reorder", F.col("top.feature").alias("component"),
                                F.col("top.shap_value").alias("contribution"))


def component_model_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_model_selection(study(spark, data_dir))


# --- recency regression ---------------------------------------------------------

class RecencyStudy:
    """Customer features with the recency target, split 60/20/20 and written."""

    target = "days_since_last_order"

    def __init__(self, spark: SparkSession, fr: RefillFrames,
                 reference_date: str = "2024-07-01", out_dir: str | None = None):
        self.spark = spark
        self.out_dir = out_dir or work_dir(spark, "recency")
        fr = fr.materialized(keep=CUSTOMER_LINE_COLUMNS)
        target = cust.recency_target(fr.lines, reference_date).select("cust_no", self.target)
        table = stored(model_table(fr.customer_features.join(target, "cust_no", "left")
                                   .join(fr.labels, "cust_no", "left")))
        labelled = table.join(splits.split_rows(table), "cust_no")
        write_splits(labelled, f"{self.out_dir}/splits", "parquet")
        self.table = read_splits(spark, f"{self.out_dir}/splits", labelled.schema, "parquet")
        self.features = feature_columns(self.table, {"split", self.target})

    def fit(self) -> FittedTrees:
        # Customers without any dated order have no target to learn from.
        known = self.table.where((F.col("split") == "train") & F.col(self.target).isNotNull())
        train = boosting.assemble(known, self.features)
        model = boosting.regressor(self.target).fit(boosting.for_fitting(train))
        return FittedTrees(self.spark, model, self.features, classification=False)


_RECENCY: dict[tuple, tuple] = {}


def recency_fit(spark: SparkSession, data_dir: str, patience: int = 10):
    key = input_key(spark, data_dir)
    if key not in _RECENCY:
        rs = RecencyStudy(spark, RefillFrames.load(spark, data_dir))
        fitted = rs.fit()
        val = rs.table.where(F.col("split") == "validation")
        m = fitted.margins_frame(val, ["cust_no", rs.target], cumulative=True)
        err = m.groupBy("round").agg(F.avg((F.col("margin") - F.col(rs.target)) ** 2)
                                     .alias("mse")).collect()
        rounds = best_round({r["round"]: r["mse"] for r in err}, patience, higher=False)
        _RECENCY[key] = (rs, fitted, rounds)
    return _RECENCY[key]


def recency_predictions(rs: RecencyStudy, fitted: FittedTrees, rounds: int,
                        split: str) -> DataFrame:
    rows = rs.table.where(F.col("split") == split)
    return fitted.first_trees(rounds).margins_frame(rows, ["cust_no", rs.target]).select(
        "cust_no", rs.target, F.col("margin").alias("predicted_days"))


def train_recency_regressor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rs, fitted, rounds = recency_fit(spark, data_dir)
    return recency_predictions(rs, fitted, rounds, "validation")


def recency_model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split MAE, and accuracy and AUC of the predicted active flag.

    Test predictions are written with their keys and the metrics are
    computed from the written file.
    """
    rs, fitted, rounds = recency_fit(spark, data_dir)
    pred = recency_predictions(rs, fitted, rounds, "test").where(F.col(rs.target).isNotNull())
    pred = pred.withColumns({
        "predicted_active": filters.active_flag(F.col("predicted_days")),
        "actual_active": filters.active_flag(F.col(rs.target)),
    })
    path = f"{rs.out_dir}/test_predictions"
    pred.write.mode("overwrite").parquet(path)
    pred = spark.read.parquet(path)
    mae = metrics.mean_absolute_error(pred, rs.target, "predicted_days").select("mae")
    acc = pred.agg(F.avg((F.col("predicted_active") == F.col("actual_active"))
                         .cast("double")).alias("accuracy"))
    auc = metrics.roc_auc(pred, "actual_active", "predicted_active").select(
        F.col("auc").alias("roc_auc"))
    return (mae.withColumn("_k", F.lit(1)).join(acc.withColumn("_k", F.lit(1)), "_k")
            .join(auc.withColumn("_k", F.lit(1)), "_k").drop("_k")
            .unpivot([], ["mae", "accuracy", "roc_auc"], "metric", "value"))
