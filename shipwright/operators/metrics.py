"""Model quality measures as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str, group_cols: list[str] | None = None) -> DataFrame:
    """n, rmse, mae and r2 (squared correlation, NULL if either side is constant)."""
    group_cols = group_cols or []
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    constant = (F.min(y) == F.max(y)) | (F.min(p) == F.max(p))  # the correlation of a constant is an error, or noise
    together = F.nullif(F.stddev_pop(y) * F.stddev_pop(p), F.lit(0.0))
    r2 = F.when(~constant, F.least(F.lit(1.0), F.pow(F.covar_pop(y, p) / together, 2)))
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
        F.avg(F.abs(p - y)).alias("mae"), r2.alias("r2"))


def confusion_counts(df: DataFrame, label: str, prediction: str, group_cols: list[str] | None = None,
                     sign: Column | None = None) -> DataFrame:
    """Per group: n, ok (label equals prediction), y1, y0, p1 and p0 for 0/1 labels.

    With ``sign`` (+1 or -1 per row) the counts are signed sums, so counts of rows
    added and removed can be folded into stored counts.
    """
    group_cols = group_cols or []
    w = F.lit(1) if sign is None else sign
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")

    def tally(cond):
        return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("long")

    return df.groupBy(*group_cols).agg(
        F.sum(w).cast("long").alias("n"), tally(y == p).alias("ok"),
        tally(y == 1).alias("y1"), tally(y == 0).alias("y0"),
        tally(p == 1).alias("p1"), tally(p == 0).alias("p0"))


def scores_from_counts(counts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """n, accuracy and Cohen's kappa from ``confusion_counts``.

    kappa = (accuracy - e) / (1 - e), e = sum over labels of outcome share times
    prediction share; NULL when n is 0 or e is 1.
    """
    group_cols = group_cols or []
    n = F.col("n").cast("double")
    acc = F.when(F.col("n") > 0, F.col("ok") / n)
    e = F.when(F.col("n") > 0, (F.col("y1") / n) * (F.col("p1") / n) + (F.col("y0") / n) * (F.col("p0") / n))
    kappa = F.when(e != F.lit(1.0), (acc - e) / (F.lit(1.0) - e))
    return counts.select(*group_cols, "n", acc.alias("accuracy"), kappa.alias("kappa"))


def classification_metrics(df: DataFrame, label: str, prediction: str,
                           group_cols: list[str] | None = None) -> DataFrame:
    """n, accuracy and Cohen's kappa for 0/1 labels (see ``scores_from_counts``)."""
    return scores_from_counts(confusion_counts(df, label, prediction, group_cols), group_cols)
