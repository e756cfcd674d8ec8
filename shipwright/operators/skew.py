"""Lookups that hold when one key has a large share of the rows.

A single key (a placeholder ticket, one huge manifest file) may hold a third of
all rows. A plain shuffle join sends all of that key's rows to one task. Here the
hot keys, those holding at least ``hot_share`` of the rows, are found from the
aggregated key counts; at most ``1 / hot_share`` keys can qualify, so their
lookup rows form a small table of proven size that is broadcast. All other rows
find theirs in a shuffle join, where the rows of hot keys are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwright.session import checkpointed


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__rk_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__rk_{k}" for k in keys])


def hot_key_rows(counts: DataFrame, count_col: str, hot_share: float) -> DataFrame:
    """Rows of ``counts`` whose count is at least ``hot_share`` of the total.

    Runs two small jobs over the aggregated counts; the result has at most
    ``1 / hot_share`` rows.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    threshold = max(1.0, hot_share * total)
    return counts.filter(F.col(count_col) >= F.lit(threshold))


def lookup_join(big: DataFrame, lookup: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Left join ``lookup`` (one row per key, NULL keys matching NULL) onto ``big``, which is read once.

    ``hot`` lists the hot keys (a few rows, columns ``keys``).
    """
    values = [c for c in lookup.columns if c not in keys]
    hot_lookup = _null_safe_join(lookup, hot.select(*keys), keys, "left_semi").select(
        *keys, *[F.col(v).alias(f"__hot_{v}") for v in values], F.lit(True).alias("__hot"))
    tagged = _null_safe_join(big, F.broadcast(hot_lookup), keys, "left")
    # The number beside the key is 0 in the lookup, so rows with another one match nothing and may go anywhere.
    spread = F.when(F.col("__hot"), F.monotonically_increasing_id() + 1).otherwise(F.lit(0)).cast("long")
    left = tagged.withColumn("__key", F.struct(*keys, spread.alias("__spread")))
    right = lookup.select(F.struct(*keys, F.lit(0).cast("long").alias("__spread")).alias("__lookup_key"),
                          *[F.col(v).alias(f"__cold_{v}") for v in values])
    joined = left.join(right, F.col("__key") == F.col("__lookup_key"), "left")
    return joined.select(*big.columns, *[F.coalesce(f"__hot_{v}", f"__cold_{v}").alias(v) for v in values])


def attach_group_count(df: DataFrame, keys: list[str], out_col: str,
                       hot_share: float = 0.01) -> DataFrame:
    """Give every row the number of rows sharing its key (NULL keys form one group).

    Equivalent to ``count(*) over (partition by keys)`` but without collecting a
    hot key's rows into one task: counts are aggregated map-side first, then
    joined back with hot keys broadcast.
    """
    counts = checkpointed(df.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias(out_col)))
    hot = hot_key_rows(counts, out_col, hot_share)
    return lookup_join(df, counts, keys, hot)
