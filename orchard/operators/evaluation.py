"""Classifier evaluation: thresholds, confusion counts, error, ROC, AUC and folds.

Curves are computed from per-score counts with distributed running sums
(range buckets plus offsets), so a fold or a label class never has to sit in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.frames import ordered_positions, ordered_running


def threshold_scores(df: DataFrame, score: str = "score", cut: float = 0.5, name: str = "prediction") -> DataFrame:
    """Class 1 when the score is strictly above ``cut``, 0 at or below, null when unknown."""
    s = F.col(score)
    return df.withColumn(name, F.when(s > cut, 1).when(s <= cut, 0).cast("int"))


def confusion_matrix(df: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    """``(predicted, actual, n)`` for every pair that occurs."""
    return df.groupBy(F.col(pred).alias("predicted"), F.col(label).alias("actual")).agg(
        F.count(F.lit(1)).alias("n")
    )


def error_rate(
    df: DataFrame, pred: str = "prediction", label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """``1 - correct / rows``, values compared directly (an unknown prediction is wrong)."""
    correct = F.coalesce(F.col(pred) == F.col(label), F.lit(False)).cast("double")
    return df.groupBy(*by).agg((F.lit(1.0) - F.avg(correct)).alias("error_rate"))


def stratified_folds(
    df: DataFrame, id_col: str, label: str, k: int = 10, seed: int = 0, name: str = "fold"
) -> DataFrame:
    """Assign ``k`` folds so that fold sizes differ by at most one within each class.

    Rows of a class are ranked in the order of a seeded hash of their id and
    dealt round-robin, so folds depend only on the seed and the ids.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = ordered_positions(keyed, [F.col("_h"), F.col(id_col)], partition_by=[label], name="_pos")
    return ranked.withColumn(name, F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_h", "_pos")


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    pos = (F.col(label) == 1).cast("long")
    return (
        df.filter(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(F.sum(pos).alias("pos"), F.sum(F.lit(1) - pos).alias("neg"))
    )


def _running(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    if not by:
        return _running(df.withColumn("_all", F.lit(0)), score, label, ["_all"]).drop("_all")
    counts = score_counts(df, score, label, by)
    run = ordered_running(
        counts,
        [F.col("threshold").desc()],
        partition_by=list(by),
        sums={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")},
        position=None,
    )
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return run.join(totals, list(by))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """One ``(fpr, tpr)`` point per group and distinct score ``c``, plus the origin.

    fpr and tpr are the shares of negatives and positives scoring ``>= c``.
    """
    run = _running(df, score, label, by)
    points = run.select(
        *by,
        "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = df.select(*by).distinct().select(
        *by, F.lit(None).cast(points.schema["threshold"].dataType).alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    ) if by else df.sparkSession.range(1).select(
        F.lit(None).cast(points.schema["threshold"].dataType).alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return points.unionByName(origin)


def auc(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve per group (tied scores count half).

    Equals the share of positive-negative pairs ranked correctly; computed as
    ``sum_c neg_c * (positives above c + pos_c / 2) / (P * N)`` from the
    running counts, with no pairing of rows.  Null when a class is absent.
    """
    run = _running(df, score, label, by)
    above = F.col("cum_pos") - F.col("pos")
    area = run.groupBy(*by).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_a"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return area.select(
        *by, F.try_divide(F.col("_a"), F.col("P").cast("double") * F.col("N")).alias("auc")
    )


def pooled_roc(curves: DataFrame, tie: Sequence[str] = ()) -> DataFrame:
    """All fpr values sorted and all tpr values sorted, each on its own, paired by position."""
    tie_cols = [F.col(c).asc_nulls_first() for c in tie]
    fpr = ordered_positions(curves.select("fpr", *tie), [F.col("fpr"), *tie_cols], name="position")
    tpr = ordered_positions(curves.select("tpr", *tie), [F.col("tpr"), *tie_cols], name="position")
    return fpr.select("position", "fpr").join(tpr.select("position", "tpr"), "position")


def cv_summary(fold_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted means over folds of error and AUC (null AUCs left out)."""
    return fold_metrics.groupBy(*by).agg(
        F.avg("error_rate").alias("mean_error"),
        F.avg("auc").alias("mean_auc"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
    )


def fold_metrics(scored: DataFrame, score: str, label: str, fold: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group and fold: error of the 0.5 threshold and AUC."""
    keys = [*by, fold]
    t = threshold_scores(scored, score, 0.5, "_pred")
    err = error_rate(t, "_pred", label, keys)
    area = auc(scored, score, label, keys)
    return err.join(area, keys, "left")
