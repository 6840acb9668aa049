"""Exact evaluation metrics as distributed aggregates.

Each metric is an aggregate over (label, prediction) counts or over distinct
scores, so its cost grows with the number of distinct values, and no step
gathers the scored rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.functions.ranking import running_totals


def score_counts(df: DataFrame, label: str, score: str, group_cols: list[str]) -> DataFrame:
    """Positives (``_pos``) and negatives (``_neg``) of every distinct score (``_s``) of a group.

    Rows without a score do not count.
    """
    y = F.col(label)
    return df.where(F.col(score).isNotNull()).groupBy(*group_cols, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(y == 1).cast("double").alias("_pos"),
        F.count_if(y == 0).cast("double").alias("_neg"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score",
            group_cols: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives x negatives); null when a class is absent.
    Rows without a score do not count.
    One row per group with ``auc``, ``positives`` and ``negatives``.
    """
    g = list(group_cols or [])
    return auc_of_counts(score_counts(df, label, score, g), g)


def auc_of_counts(per_score: DataFrame, group_cols: list[str]) -> DataFrame:
    """``roc_auc`` of the rows that ``score_counts`` counted; reads the counts several times."""
    g = group_cols
    ranked = running_totals(per_score, g, "_s", ["_neg"])
    pairs = F.col("_pos") * (F.col("_neg_before") + F.lit(0.5) * F.col("_neg"))
    out = ranked.groupBy(*g).agg(
        F.sum(pairs).alias("_pairs"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"))
    denom = F.col("positives").cast("double") * F.col("negatives")
    return out.select(*g, F.when(denom > 0, F.col("_pairs") / denom).alias("auc"),
                      "positives", "negatives")


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.groupBy(F.col(label).alias("y"), F.col(pred).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label",
                          pred: str = "prediction") -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support (classes 0, 1).

    Adds macro (unweighted) and weighted (by support) averages; a ratio with
    an empty denominator is 0. The ``accuracy`` row carries the accuracy in
    ``f1_score`` with null precision and recall.
    """
    cm = confusion_counts(df, label, pred)
    c = {f"n{y}{p}": F.coalesce(F.sum(F.when((F.col("y") == y) & (F.col("p") == p),
                                             F.col("n"))), F.lit(0)).cast("double")
         for y in (0, 1) for p in (0, 1)}
    counts = cm.agg(*[v.alias(k) for k, v in c.items()])
    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        prec, rec = _safe(tp, tp + fp), _safe(tp, tp + fn)
        rows.append((str(k), prec, rec, _safe(2 * prec * rec, prec + rec), tp + fn))
    total = sum((F.col(k) for k in c), F.lit(0.0))
    wide = counts.select(
        *[x.alias(f"{name}_{i}") for i, (name, *vals) in enumerate(rows)
          for x, name in zip(vals, ["precision", "recall", "f1", "support"])],
        total.alias("total"), (F.col("n00") + F.col("n11")).alias("correct"))
    out = []
    for i, (name, *_) in enumerate(rows):
        out.append(wide.select(F.lit(name).alias("label"),
                               F.col(f"precision_{i}").alias("precision"),
                               F.col(f"recall_{i}").alias("recall"),
                               F.col(f"f1_{i}").alias("f1_score"),
                               F.col(f"support_{i}").cast("long").alias("support")))
    for metric in ("precision", "recall", "f1"):
        wide = wide.withColumns({
            f"macro_{metric}": (F.col(f"{metric}_0") + F.col(f"{metric}_1")) / 2,
            f"weighted_{metric}": _safe(F.col(f"{metric}_0") * F.col("support_0")
                                        + F.col(f"{metric}_1") * F.col("support_1"),
                                        F.col("total")),
        })
    for kind in ("macro", "weighted"):
        out.append(wide.select(F.lit(f"{kind} avg").alias("label"),
                               F.col(f"{kind}_precision").alias("precision"),
                               F.col(f"{kind}_recall").alias("recall"),
                               F.col(f"{kind}_f1").alias("f1_score"),
                               F.col("total").cast("long").alias("support")))
    out.append(wide.select(F.lit("accuracy").alias("label"),
                           F.lit(None).cast("double").alias("precision"),
                           F.lit(None).cast("double").alias("recall"),
                           _safe(F.col("correct"), F.col("total")).alias("f1_score"),
                           F.col("total").cast("long").alias("support")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def mean_absolute_error(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Mean absolute error over rows with a non-null label (null prediction as 0)."""
    rows = df.where(F.col(label).isNotNull())
    return rows.agg(
        F.avg(F.abs(F.col(label) - F.coalesce(F.col(pred), F.lit(0.0)))).alias("mae"),
        F.count(F.lit(1)).alias("rows"))


def log_loss(label: Column, prob: Column, eps: float = 1e-15) -> Column:
    p = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    return -(label * F.log(p) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - p))
