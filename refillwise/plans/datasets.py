"""Labelled customer training sets, their splits, scaling and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillwise.functions import metrics
from refillwise.operators import customers as cust
from refillwise.operators import scaling, splits
from refillwise.operators.filters import active_flag
from refillwise.plans.frames import RefillFrames
from refillwise.session import work_dir
from refillwise.sources.sinks import read_splits, write_splits

LABELS = ["active_flag", "inactive_flag"]
NOT_FEATURES = {"cust_no", "active_flag", "inactive_flag", "days_since_last_order"}


def training_table(fr: RefillFrames) -> DataFrame:
    """Customer features with the activity labels, one row per customer."""
    return fr.customer_features.join(fr.labels, "cust_no", "inner")


def feature_columns(table: DataFrame, exclude: set[str] | None = None) -> list[str]:
    return scaling.numeric_features(table, NOT_FEATURES | set(exclude or ()))


def model_table(table: DataFrame, exclude: set[str] | None = None) -> DataFrame:
    """Keys, labels and zero-filled numeric features (trees reject nulls)."""
    feats = feature_columns(table, exclude)
    keep = [c for c in ["cust_no", "split", *LABELS, "days_since_last_order"]
            if c in table.columns]
    return table.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                 for c in feats])


def split_by_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = RefillFrames.load(spark, data_dir)
    return splits.split_by_customer(fr.labels)


def split_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = RefillFrames.load(spark, data_dir)
    return splits.split_rows(fr.customer_features)


def split_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fr = RefillFrames.load(spark, data_dir)
    return splits.split_summary(splits.split_by_customer(fr.labels), fr.remaining)


def write_training_splits(spark: SparkSession, fr: RefillFrames,
                          path: str | None = None) -> DataFrame:
    """Write the labelled customer table as one CSV folder per split; read it back."""
    path = path or work_dir(spark, "training-splits")
    table = training_table(fr)
    rows = table.join(splits.split_by_customer(table), "cust_no")
    write_splits(rows, path)
    return read_splits(spark, path, rows.schema)


def write_training_splits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and label of every customer in the written training set."""
    return write_training_splits(spark, RefillFrames.load(spark, data_dir)).select(
        "cust_no", "split", F.col("active_flag").cast("int"))


def class_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    table = write_training_splits(spark, RefillFrames.load(spark, data_dir))
    return splits.class_distribution(table).select(
        "split", F.col("active_flag").cast("int"), "customers")


def stored(table: DataFrame, name: str = "customer-table") -> DataFrame:
    """A table, written to the shared working folder for jobs that read it more than once."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def stored_features(fr: RefillFrames) -> DataFrame:
    """Customer features, written for jobs that fit on them and then apply the fit."""
    return stored(fr.customer_features)


def standardize_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = stored_features(RefillFrames.load(spark, data_dir))
    return scaling.standardized_long(feats, scaling.numeric_features(feats))


def standardized_wide(fr: RefillFrames) -> tuple[DataFrame, list[str]]:
    feats = stored_features(fr)
    cols = scaling.numeric_features(feats)
    z = scaling.standardize(
        feats.select("cust_no", *[F.col(c).cast("double") for c in cols]), cols)
    return z, cols


def pca_projection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    z, cols = standardized_wide(RefillFrames.load(spark, data_dir))
    return scaling.projection_long(z, scaling.fit_pca(z, cols))


def pca_top_loadings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    z, cols = standardized_wide(RefillFrames.load(spark, data_dir))
    return scaling.top_loadings(spark, scaling.fit_pca(z, cols))


def assemble_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per customer beside its key and label."""
    table = model_table(training_table(RefillFrames.load(spark, data_dir)))
    feats = feature_columns(table)
    return scaling.vector_column(table, feats).select("cust_no", "active_flag", "features")


# --- metrics on stand-in scores ---------------------------------------------

def scored_customers(fr: RefillFrames) -> DataFrame:
    return fr.labels.join(fr.report.select("cust_no", "mean_adherence_score"),
                          "cust_no", "left")


def roc_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the mean adherence score (null as 0) against the active label."""
    df = scored_customers(RefillFrames.load(spark, data_dir)).select(
        F.col("active_flag").alias("label"),
        F.coalesce(F.col("mean_adherence_score"), F.lit(0.0)).alias("score"))
    return metrics.roc_auc(df, "label", "score")


def classification_report_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the rule 'mean adherence score >= 0.5' against the label."""
    df = scored_customers(RefillFrames.load(spark, data_dir)).select(
        F.col("active_flag").alias("label"),
        F.when(F.col("mean_adherence_score") >= 0.5, 1).otherwise(0).alias("prediction"))
    return metrics.classification_report(df, "label", "prediction")


def mean_absolute_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting recency by the mean gap between orders."""
    fr = RefillFrames.load(spark, data_dir)
    target = cust.recency_target(fr.lines)
    pred = fr.profile.select("cust_no", "avg_days_between_orders")
    df = target.join(pred, "cust_no", "left")
    return metrics.mean_absolute_error(df, "days_since_last_order",
                                       "avg_days_between_orders")


def infer_activity_flag(df: DataFrame, col: str = "predicted_days",
                        threshold: int = 180) -> DataFrame:
    """1 when the predicted days since last order are at most ``threshold``."""
    return df.withColumn("predicted_active", active_flag(F.col(col), threshold))


def infer_activity_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    target = cust.recency_target(RefillFrames.load(spark, data_dir).lines)
    df = target.select("cust_no", F.col("days_since_last_order").cast("double")
                       .alias("predicted_days"))
    return infer_activity_flag(df)
