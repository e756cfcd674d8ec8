"""Column profiling: frequencies, modes, missing and distinct counts, numeric
summaries, spread, value listings, structure and histograms.

All functions are generic over column names and return long-format DataFrames
with a ``column_name`` column. Wide tables are reshaped ("melted") into
(column_name, value) rows so that one grouped aggregate, combined map-side,
profiles every column at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwright.functions.missing import is_missing
from shipwright.operators.ordered import exact_quantiles, gini_mean_difference
from shipwright.session import checkpointed

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def melt(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Reshape to one row per (row, column): column_name, text_value, number_value,
    whole_value, missing (NULL/NaN/''), is_null (NULL only). Text lands in text_value,
    numbers in number_value as double; whole_value keeps all digits of integers."""
    keep = keep or []
    items = []
    for c in columns:
        dtype = df.schema[c].dataType
        numeric = _is_numeric(dtype)
        items.append(F.struct(
            F.lit(c).alias("column_name"),
            (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("text_value"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("number_value"),
            (F.col(c) if isinstance(dtype, T.IntegralType) else F.lit(None)).cast("long").alias("whole_value"),
            is_missing(c, dtype).alias("missing"),
            F.col(c).isNull().alias("is_null"),
        ))
    return df.select(*keep, F.explode(F.array(*items)).alias("__m")).select(*keep, "__m.*")


def _column_list(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)],
                                 "column_name string, __pos int")


def frequency_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n): rows per known value; NULL, NaN and '' left out.
    Values are rendered as text, integers in plain digits."""
    items = []
    for c in columns:
        dtype = df.schema[c].dataType
        items.append(F.struct(F.lit(c).alias("column_name"),
                              F.when(~is_missing(c, dtype), F.col(c).cast("string")).alias("value")))
    return (df.select(F.explode(F.array(*items)).alias("m")).select("m.*")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def column_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mode, n): most frequent known value; ties to the lowest value
    (numeric order for numeric columns, code point order for text). A column
    without known values gives mode NULL and n 0."""
    items = []
    for c in columns:
        dtype = df.schema[c].dataType
        known = ~is_missing(c, dtype)
        items.append(F.struct(
            F.lit(c).alias("column_name"),
            F.when(known, F.col(c).cast("string")).alias("value"),
            F.when(known, F.col(c).cast("double") if _is_numeric(dtype) else F.lit(None).cast("double"))
            .alias("num_key"),
        ))
    counts = (df.select(F.explode(F.array(*items)).alias("m")).select("m.*")
              .filter(F.col("value").isNotNull())
              .groupBy("column_name", "value", "num_key").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "num_key", "value")).alias("b"))
    best = best.select("column_name", F.col("b.value").alias("mode"), (-F.col("b.neg_n")).alias("n"))
    spark = df.sparkSession
    return (_column_list(spark, columns).join(best, "column_name", "left")
            .select("column_name", "mode", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def missing_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, rows, missing) in one pass."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count_if(is_missing(c, df.schema[c].dataType)).alias(c))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
                                  for c in columns]))
    return wide.select(F.col("__rows").alias("rows"), stacked.alias("m")) \
        .select("m.column_name", "rows", F.col("m.missing").cast("long").alias("missing"))


def describe_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, known, missing, distinct_values): blanks and NaN count as missing;
    distinct counts compare text exactly and numbers by value."""
    columns = columns or df.columns
    m = melt(df, columns)
    per_value = m.groupBy("column_name", "text_value", "number_value", "whole_value", "missing") \
        .agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum(F.when(~F.col("missing"), F.col("n")).otherwise(0)).cast("long").alias("known"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).cast("long").alias("missing"),
        F.count_if(~F.col("missing")).cast("long").alias("distinct_values"),
    )
    return _column_list(df.sparkSession, columns).join(out, "column_name", "left") \
        .select("column_name", F.coalesce("known", F.lit(0)).cast("long").alias("known"),
                F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
                F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


def structure_summary(df: DataFrame) -> DataFrame:
    """(column_name, position, type, rows, distinct_values): stored rows, repeats
    included; distinct non-NULL values (NaN is a value)."""
    columns = df.columns
    m = melt(df, columns)
    per_value = m.groupBy("column_name", "text_value", "number_value", "whole_value", "is_null") \
        .agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_if(~F.col("is_null")).cast("long").alias("distinct_values"))
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, type string")
    return types.join(out, "column_name", "left").select(
        "column_name", "position", "type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))


QUANTILES = {"p05": 0.05, "p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p95": 0.95}


def known_numbers(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., column_name, number_value) for the known (not NULL/NaN) values."""
    keep = keep or []
    return melt(df, columns, keep).filter(~F.col("missing")).select(*keep, "column_name", "number_value")


def _all_groups(df: DataFrame, expected: DataFrame, group_cols: list[str]) -> DataFrame:
    return expected.join(df, group_cols, "left")


def numeric_summary(known: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., n, mean, sum, min, max, p05..p95) from long (group..., number_value)
    rows: one pipeline of value counts, bucketed running counts and one aggregate."""
    return exact_quantiles(known, group_cols, "number_value", QUANTILES, moments=True) \
        .select(*group_cols, "n", "mean", "sum", "min", "max", *QUANTILES)


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n, mean, sum, min, max, p05..p95) over known values; exact
    quantiles interpolated at position 1 + (n - 1) p."""
    out = _all_groups(numeric_summary(known_numbers(df, columns), ["column_name"]),
                      _column_list(df.sparkSession, columns), ["column_name"])
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      "mean", "sum", "min", "max", *QUANTILES)


def median_summary(known: DataFrame, group_cols: list[str]) -> DataFrame:
    return exact_quantiles(known, group_cols, "number_value", {"median": 0.5})


def column_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median, n): exact median of known values (NULL when n is 0)."""
    q = median_summary(known_numbers(df, columns), ["column_name"])
    return _column_list(df.sparkSession, columns).join(q, "column_name", "left") \
        .select("column_name", "median", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def spread_summary(known: DataFrame, group_cols: list[str]) -> DataFrame:
    return gini_mean_difference(known, group_cols, "number_value")


def describe_spread(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n, gmd, info): Gini mean difference and the tie measure."""
    g = spread_summary(known_numbers(df, columns), ["column_name"])
    return _column_list(df.sparkSession, columns).join(g, "column_name", "left") \
        .select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "gmd", "info")


def describe_values(df: DataFrame, columns: list[str], few: int = 20, extremes: int = 5) -> DataFrame:
    """Value listing per column over known values.

    Columns with at most ``few`` distinct values: one 'value' row each. Others:
    'lowest' and 'highest' rows for the ``extremes`` smallest and largest distinct
    values, ranked from the extreme inward. Every task keeps only the first few values of each column before they
    are brought together, so a column of billions of distinct values never lands in one task.
    """
    m = melt(df, columns).filter(~F.col("missing"))
    keys = ["number_value", "whole_value", "text_value"]
    counts = checkpointed(m.groupBy("column_name", *keys).agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("known"), F.count(F.lit(1)).alias("distinct"))

    def first(order, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*[order(k) for k in keys]))
        return counts.withColumn("rank", rank).filter(F.col("rank") <= most).join(totals, "column_name")

    def listed(rows: DataFrame, kind: str, rank: Column) -> DataFrame:
        return rows.select("column_name", F.lit(kind).alias("kind"), rank.alias("rank"), "text_value", "number_value", "n",
                           (F.col("n") / F.col("known")).alias("share"))

    low, many = first(F.asc, max(few, extremes)), F.col("distinct") > few
    return listed(low.filter(~many), "value", F.lit(None).cast("int")).union(
        listed(low.filter(many & (F.col("rank") <= extremes)), "lowest", F.col("rank"))).union(
        listed(first(F.desc, extremes).filter(many), "highest", F.col("rank")))


def histogram(df: DataFrame, measures: dict, bins: int = 20) -> DataFrame:
    """Equal-width bin tables, one per measure: (measure, bin, lower, upper, n).

    With the measure's min and max, width w = (max - min) / (bins - 1); x falls in
    bin ceil((x - min)/w - 0.5), so the first bin is centred on the minimum. All
    bins are listed, empty ones with n = 0; a constant measure has one bin.
    Measures are columns; NULL and NaN values are left out.
    """
    spark = df.sparkSession
    names = list(measures)
    items = [F.struct(F.lit(k).alias("measure"), v.cast("double").alias("x")) for k, v in measures.items()]
    long = df.select(F.explode(F.array(*items)).alias("m")).select("m.*") \
        .filter(F.col("x").isNotNull() & ~F.isnan("x"))
    long = checkpointed(long)
    ranges = {r["measure"]: (r["lo"], r["hi"]) for r in
              long.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    grid_rows, bin_expr = [], F.lit(None).cast("int")
    for name in names:
        if name not in ranges:
            continue
        lo, hi = ranges[name]
        if hi == lo:
            grid_rows.append((name, 0, lo, lo))
            b = F.lit(0)
        else:
            w = (hi - lo) / (bins - 1)
            grid_rows += [(name, i, lo + (i - 0.5) * w, lo + (i + 0.5) * w) for i in range(bins)]
            b = F.least(F.greatest(F.ceil((F.col("x") - F.lit(lo)) / F.lit(w) - F.lit(0.5)),
                                   F.lit(0)), F.lit(bins - 1)).cast("int")
        bin_expr = F.when(F.col("measure") == F.lit(name), b).otherwise(bin_expr)
    counts = long.withColumn("bin", bin_expr).groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(grid_rows, "measure string, bin int, lower double, upper double")
    return grid.join(counts, ["measure", "bin"], "left") \
        .select("measure", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
