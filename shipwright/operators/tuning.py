"""Candidate grids and k-fold cross-validation of MLlib estimators."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def grid_candidates(width: int, length: int) -> list[int]:
    """Distinct floor(2 + (width - 2) i / (length - 1)) for i = 0..length-1:
    features-per-split values spread from 2 to the design width."""
    if length <= 1 or width <= 2:
        return [min(2, max(1, width))]
    vals = {2 + ((width - 2) * i) // (length - 1) for i in range(length)}
    return sorted(vals)


def cross_validate(data: DataFrame, make_estimator, candidates: list[int], k: int,
                   score, fold_col: str = "fold", parallelism: int = 8) -> list[dict]:
    """Fit one model per (candidate, fold) on the other folds and score the held-out fold.

    ``make_estimator(candidate)`` returns an unfitted estimator; ``score(predictions)``
    returns a one-row DataFrame of metrics. Fits run concurrently as separate Spark
    jobs; only the metric rows come back to the Spark driver. ``data`` should be
    persisted by the caller.
    """
    tasks = [(c, f) for c in candidates for f in range(1, k + 1)]

    def run(task):
        c, f = task
        model = make_estimator(c).fit(data.filter(F.col(fold_col) != f))
        row = score(model.transform(data.filter(F.col(fold_col) == f))).first()
        return {"candidate": c, "fold": f, **row.asDict()}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(run, tasks))


def summarize(spark: SparkSession, rows: list[dict], metrics: list[str], sd_of: str,
              best: str, higher_is_better: bool) -> DataFrame:
    """Fold means per candidate, the sample sd of ``sd_of``, and ``selected`` on the
    best candidate (ties to the smaller candidate)."""
    schema = "candidate int, fold int, " + ", ".join(f"{m} double" for m in metrics)
    df = spark.createDataFrame([tuple([r["candidate"], r["fold"]] + [
        None if r.get(m) is None else float(r[m]) for m in metrics]) for r in rows], schema)
    agg = df.groupBy("candidate").agg(*[F.avg(m).alias(m) for m in metrics],
                                      F.stddev_samp(sd_of).alias(f"{sd_of}_sd"))
    rows_ = agg.collect()
    key = (lambda r: (-(r[best] if r[best] is not None else -math.inf), r["candidate"])) if higher_is_better \
        else (lambda r: ((r[best] if r[best] is not None else math.inf), r["candidate"]))
    chosen = sorted(rows_, key=key)[0]["candidate"]
    return agg.withColumn("selected", F.col("candidate") == F.lit(chosen))


def selected_candidate(report: DataFrame) -> int:
    return report.filter(F.col("selected")).first()["candidate"]
