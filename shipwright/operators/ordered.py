"""Exact order statistics without pulling a whole group into one task.

A running count over a globally sorted column normally needs a window with no
partitioning (one task) or one partition per group. Here each group's values are
split into buckets by a monotone function of the value (log-scale slices, or a
hash prefix when ordering by that hash), per-bucket totals are
aggregated into a small table (groups x occupied buckets; the bucket function
has a fixed, value-independent range), their prefix sums are joined back as offsets, and the running count
is finished by a window partitioned by (group, bucket). Exact medians,
interpolated quantiles, the Gini mean difference and stratified ranks all build
on this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwright.session import checkpointed, stored


def log_buckets(value: Column, per_octave: int = 64) -> Column:
    """A bucket number that never decreases as ``value`` grows, computed from the
    value alone: zero has its own bucket, and each power-of-two range of |x| is
    cut into ``per_octave`` equal slices, mirrored for negative values.

    Needs no pass over the data, and spreads values evenly on a log scale, so a
    long right tail (fares) does not pile into one bucket.
    """
    v = value.cast("double")
    a = F.abs(v)
    e = F.floor(F.log2(a))
    slot = e * F.lit(per_octave) + F.floor(F.lit(float(per_octave)) * (a / F.pow(F.lit(2.0), e) - F.lit(1.0)))
    slot = F.when(a == F.lit(float("inf")), F.lit(1 << 40)).otherwise(slot.cast("long") + F.lit(1 << 20))
    return (F.when(v == F.lit(0.0), F.lit(0)).when(v > 0, slot).otherwise(-slot)).cast("long")


def running_count(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  weight_col: str | None = None, bucket: Column | None = None) -> DataFrame:
    """Add ``__C`` (inclusive running weight in ``order_cols`` order within the group)
    and ``__n`` (group total weight).

    ``bucket`` must not decrease along the order (e.g. a hash prefix when ordering
    by that hash); by default log-scale buckets of the first (numeric) order column.
    ``df`` is read twice, so it should be stored or checkpointed.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    if bucket is None:
        bucket = log_buckets(F.col(order_cols[0]))
    b = df.withColumn("__b", bucket).withColumn("__w", w.cast("long"))
    totals = b.groupBy(*group_cols, "__b").agg(F.sum("__w").alias("__bt"))
    gw = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    offsets = (totals
               .withColumn("__off", F.coalesce(F.sum("__bt").over(
                   gw.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("__n", F.sum("__bt").over(gw))
               .drop("__bt"))
    joined = _join_small(b, stored(offsets, "offsets"), group_cols + ["__b"])
    win = (Window.partitionBy(*group_cols, "__b")
           .orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn("__C", F.col("__off") + F.sum("__w").over(win))
            .drop("__off", "__b"))


def _join_small(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Join the table of groups x occupied buckets onto the rows.

    Its size grows with the number of groups, so it carries no broadcast hint.
    It is stored, so its size is known when the join is planned: under
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and the rows stay
    where they are, otherwise both sides are shuffled.
    """
    cond = None
    renamed = small.select(*[F.col(k).alias(f"__s_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"__s_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, "inner").drop(*[f"__s_{k}" for k in keys])


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """(group..., value, c): count of each known value; map-side combined."""
    return (df.filter(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("c")))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float], moments: bool = False) -> DataFrame:
    """Exact interpolated quantiles per group, one row per group with known values.

    Quantile p sits at position h = 1 + (n - 1) p of the sorted values; the result
    interpolates linearly between the values at ranks floor(h) and ceil(h). The
    value at rank r is the smallest value whose running count reaches r, found by
    a conditional ``min`` in one grouped aggregate. NULL values must be removed
    beforehand (pass NaN-free data). With ``moments``, the same aggregate also
    returns mean, sum, min and max.
    """
    vc = checkpointed(value_counts(df, group_cols, value_col))
    rc = running_count(vc, group_cols, [value_col], "c")
    aggs = [F.max("__n").alias("n")]
    if moments:
        v, c = F.col(value_col).cast("double"), F.col("c").cast("double")
        aggs += [F.sum(v * c).alias("sum"), F.min(v).alias("min"), F.max(v).alias("max")]
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("__n") - F.lit(1)) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.min(F.when(F.col("__C") >= lo, F.col(value_col))).alias(f"__lo_{name}"))
        aggs.append(F.min(F.when(F.col("__C") >= hi, F.col(value_col))).alias(f"__hi_{name}"))
        aggs.append(F.max(h - lo).alias(f"__fr_{name}"))
    out = rc.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in out.columns if not c.startswith("__")]
    for name in probs:
        lo, hi, fr = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__fr_{name}")
        cols.append(F.when(fr == F.lit(0.0), lo.cast("double")).otherwise(lo + (hi - lo) * fr)
                    .cast("double").alias(name))
    if moments:
        cols.append((F.col("sum") / F.col("n")).alias("mean"))
    return out.select(*cols)


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out: str = "median") -> DataFrame:
    """Exact median per group (mean of the middle two for an even count) and ``n``."""
    return exact_quantiles(df, group_cols, value_col, {out: 0.5})


def gini_mean_difference(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group: n, gmd (mean |xi - xj| over ordered pairs i != j) and info
    ((1 - sum (c/n)^3) / (1 - 1/n^2)), both NULL for n < 2.

    With distinct values v, counts c and inclusive running counts C, the pair
    sum is 2 * sum v c (2C - c - n); no pairs are materialised.
    """
    vc = checkpointed(value_counts(df, group_cols, value_col))
    rc = running_count(vc, group_cols, [value_col], "c")
    v, c, C, n = (F.col(value_col).cast("double"), F.col("c").cast("double"),
                  F.col("__C").cast("double"), F.col("__n").cast("double"))
    agg = rc.groupBy(*group_cols).agg(
        F.max("__n").alias("n"),
        F.sum(v * c * (F.lit(2.0) * C - c - n)).alias("__s"),
        F.sum(F.pow(c / n, 3)).alias("__cube"),
    )
    nn = F.col("n").cast("double")
    return (agg
            .withColumn("gmd", F.when(F.col("n") >= 2, F.lit(2.0) * F.col("__s") / (nn * (nn - 1))))
            .withColumn("info", F.when(F.col("n") >= 2,
                                       (F.lit(1.0) - F.col("__cube")) / (F.lit(1.0) - F.lit(1.0) / (nn * nn))))
            .drop("__s", "__cube"))


def hashed_rank(df: DataFrame, group_cols: list[str], key_col: str, seed: int,
                prefix_hex: int = 3) -> DataFrame:
    """Add ``__rank``: a reproducible 1-based rank within each group, ordered by
    md5(seed ':' key) then key. Independent of partitioning and input order.

    The first ``prefix_hex`` hex digits of the hash bucket the rows (16^prefix_hex
    buckets per group), which keeps every window task small. ``df`` is read twice,
    so it should be stored; hashes are made anew each time and kept nowhere.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    with_h = df.withColumn("__h", F.unhex(h))  # half as long, in the same order
    bucket = F.conv(F.substring(h, 1, prefix_hex), 16, 10).cast("int")
    out = running_count(with_h, group_cols, ["__h", key_col], None, bucket=bucket)
    return out.withColumnRenamed("__C", "__rank").drop("__h", "__w", "__n")
