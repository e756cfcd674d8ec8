"""Statistics that stay cheap at any scale: sketch quantiles and keys that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: n (exact) and sketch quantiles with rank error about 1/accuracy."""
    arr = F.percentile_approx(F.col(value_col), list(probs.values()), accuracy)
    out = df.groupBy(*group_cols).agg(F.count(value_col).alias("n"), arr.alias("__q"))
    return out.select(*group_cols, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(probs)])


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """(key, n): every non-NULL key holding at least ``min_share`` of the rows, with
    its exact row count."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(float(min_share) * df.count()))
