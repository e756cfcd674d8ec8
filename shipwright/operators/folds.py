"""Reproducible, stratified cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwright.operators.ordered import hashed_rank
from shipwright.session import stored


def assign_folds(df: DataFrame, key_col: str, k: int = 10, seed: int = 666,
                 strata: str | None = None, out: str = "fold") -> DataFrame:
    """Add a fold number 1..k.

    Within each stratum, rows are ranked by md5(seed ':' key) and dealt round-robin
    into the folds. Each stratum starts where the one before it has stopped, so fold
    sizes differ by at most one, within a stratum and overall, and the
    assignment depends only on the seed and the keys, never on partitioning or
    row order. Ranks come from bucketed running counts; no stratum is gathered
    into one task. The rows are stored once, as they are read for each of these counts.
    """
    df = stored(df, "unfolded")
    ranked = hashed_rank(df, [strata] if strata else [], key_col, seed)
    if strata:
        sizes = df.groupBy(F.col(strata).alias("__stratum")).agg(F.count(F.lit(1)).alias("__n"))
        before = sizes.select("__stratum", (F.sum("__n").over(Window.orderBy("__stratum")) - F.col("__n")).alias("__before"))
        ranked = ranked.join(before, F.col(strata).eqNullSafe(F.col("__stratum"))).withColumn(
            "__rank", F.col("__rank") + F.col("__before")).drop("__stratum", "__before")
    return ranked.withColumn(out, ((F.col("__rank") - F.lit(1)) % F.lit(k) + F.lit(1)).cast("int")) \
        .drop("__rank")
