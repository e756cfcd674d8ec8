"""Profiling jobs over the two passenger tables.

These are the checks made before and after each preparation step: previews,
frequency tables, modes, medians, missing and distinct counts, numeric
summaries, spread, value listings, structure and fare histograms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.functions.numeric import log1p_fare, per_member_share
from shipwright.operators import profiling
from shipwright.operators.skew import attach_group_count
from shipwright.plans.common import (DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, TABLES, long_both, passengers, per_table,
                                     table_columns, union_all)
from shipwright.sources.tables import TRAIN, read_table, stored_table

NUMERIC_SUMMARY_COLUMNS = ["Age", "Fare", "SibSp", "Parch"]
SPREAD_COLUMNS = ["Age", "Fare"]
FEW_VALUED_COLUMNS = ["Survived", "Pclass", "Sex", "SibSp", "Parch", "Embarked"]
MODE_COLUMNS = ["Embarked", "Sex", "Pclass", "Ticket", "Cabin"]


def head_rows(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The k labeled passengers with the smallest ids, every column as stored.

    Only ids are compared to find them; whole rows are read for the k ids alone.
    """
    df = read_table(spark, data_dir, TRAIN)
    ids = df.select("PassengerId").distinct().orderBy("PassengerId").limit(k)
    return df.join(ids, "PassengerId", "left_semi").dropDuplicates(["PassengerId"]).orderBy("PassengerId")


HEAD_ROWS_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL})
SELECT * FROM p ORDER BY PassengerId LIMIT 6
"""


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent known value of each categorical column of labeled passengers."""
    return profiling.column_mode(passengers(spark, data_dir, TRAIN), MODE_COLUMNS)


COLUMN_MODE_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
v AS (
  SELECT 'Embarked' AS column_name, Embarked AS value, NULL::DOUBLE AS k FROM p WHERE Embarked <> ''
  UNION ALL SELECT 'Sex', Sex, NULL FROM p WHERE Sex <> ''
  UNION ALL SELECT 'Pclass', CAST(Pclass AS VARCHAR), Pclass FROM p WHERE Pclass IS NOT NULL
  UNION ALL SELECT 'Ticket', Ticket, NULL FROM p WHERE Ticket <> ''
  UNION ALL SELECT 'Cabin', Cabin, NULL FROM p WHERE Cabin <> ''
), c AS (SELECT column_name, value, k, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, k, value) AS rn FROM c)
SELECT l.column_name, r.value AS mode, coalesce(r.n, 0) AS n
FROM (VALUES ('Embarked'), ('Sex'), ('Pclass'), ('Ticket'), ('Cabin')) l(column_name)
LEFT JOIN r ON r.column_name = l.column_name AND r.rn = 1
"""


def column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of Age, Fare, SibSp and Parch in both tables."""
    known = long_both(spark, data_dir, lambda df, keep: profiling.known_numbers(df, NUMERIC_SUMMARY_COLUMNS, keep))
    q = profiling.median_summary(known, ["source_table", "column_name"])
    return table_columns(spark, NUMERIC_SUMMARY_COLUMNS).join(q, ["source_table", "column_name"], "left") \
        .select("source_table", "column_name", "median", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _per_table_numeric_sql(select_body: str) -> str:
    parts = []
    for t, cte in (("passengers_train", DISTINCT_TRAIN_SQL), ("passengers_test", DISTINCT_TEST_SQL)):
        for c in NUMERIC_SUMMARY_COLUMNS:
            parts.append(f"SELECT '{t}' AS source_table, '{c}' AS column_name, "
                         + select_body.format(c=f"x") +
                         f" FROM (SELECT CAST({c} AS DOUBLE) AS x FROM ({cte}) "
                         f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))")
    return "\nUNION ALL\n".join(parts)


COLUMN_MEDIAN_SQL = _per_table_numeric_sql("quantile_cont(x, 0.5) AS median, count(x) AS n")


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column in both tables (NULL, NaN, '')."""
    return per_table(spark, data_dir, lambda df: profiling.missing_count(df))


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled passengers per value of each few-valued column, missing left out."""
    return profiling.frequency_table(passengers(spark, data_dir, TRAIN), FEW_VALUED_COLUMNS)


FREQUENCY_TABLE_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
v AS (
  SELECT 'Survived' AS column_name, CAST(Survived AS VARCHAR) AS value FROM p
  UNION ALL SELECT 'Pclass', CAST(Pclass AS VARCHAR) FROM p
  UNION ALL SELECT 'Sex', nullif(Sex, '') FROM p
  UNION ALL SELECT 'SibSp', CAST(SibSp AS VARCHAR) FROM p
  UNION ALL SELECT 'Parch', CAST(Parch AS VARCHAR) FROM p
  UNION ALL SELECT 'Embarked', nullif(Embarked, '') FROM p
)
SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL
"""


_TEXT = {"Name", "Sex", "Ticket", "Cabin", "Embarked"}
_DOUBLE = {"Age", "Fare"}
_TYPES = {"PassengerId": "bigint", "Survived": "int", "Pclass": "int", "Name": "string", "Sex": "string",
          "Age": "double", "SibSp": "int", "Parch": "int", "Ticket": "string", "Fare": "double",
          "Cabin": "string", "Embarked": "string"}
_TABLE_COLUMNS = {
    "passengers_train": list(_TYPES),
    "passengers_test": [c for c in _TYPES if c != "Survived"],
}


def _missing_sql(c: str) -> str:
    if c in _TEXT:
        return f"({c} IS NULL OR {c} = '')"
    if c in _DOUBLE:
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def _per_column_sql(body, distinct: bool = True) -> str:
    parts = []
    for t, cte in (("passengers_train", DISTINCT_TRAIN_SQL), ("passengers_test", DISTINCT_TEST_SQL)):
        src = f"({cte})" if distinct else t
        for pos, c in enumerate(_TABLE_COLUMNS[t], start=1):
            parts.append(f"SELECT '{t}' AS source_table, '{c}' AS column_name, {body(c, pos)} FROM {src}")
    return "\nUNION ALL\n".join(parts)


MISSING_COUNT_SQL = _per_column_sql(
    lambda c, pos: f"count(*) AS rows, count(*) FILTER (WHERE {_missing_sql(c)}) AS missing")

DESCRIBE_COUNTS_SQL = _per_column_sql(
    lambda c, pos: f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS known, "
                   f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing, "
                   f"count(DISTINCT CASE WHEN NOT {_missing_sql(c)} THEN {c} END) AS distinct_values")

STRUCTURE_SUMMARY_SQL = _per_column_sql(
    lambda c, pos: f"CAST({pos} AS INT) AS position, '{_TYPES[c]}' AS type, count(*) AS rows, "
                   f"count(DISTINCT {c}) AS distinct_values", distinct=False)


def describe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known, missing and distinct value counts per column of both tables."""
    return per_table(spark, data_dir, lambda df: profiling.describe_counts(df))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sum, range and seven exact quantiles of the numeric columns."""
    known = long_both(spark, data_dir, lambda df, keep: profiling.known_numbers(df, NUMERIC_SUMMARY_COLUMNS, keep))
    q = profiling.numeric_summary(known, ["source_table", "column_name"])
    return table_columns(spark, NUMERIC_SUMMARY_COLUMNS).join(q, ["source_table", "column_name"], "left") \
        .select("source_table", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                "mean", "sum", "min", "max", *profiling.QUANTILES)


DESCRIBE_NUMERIC_SQL = _per_table_numeric_sql(
    "count(x) AS n, avg(x) AS mean, sum(x) AS sum, min(x) AS min, max(x) AS max, "
    "quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.10) AS p10, quantile_cont(x, 0.25) AS p25, "
    "quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90, "
    "quantile_cont(x, 0.95) AS p95")


def describe_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini mean difference and the tie measure of Age and Fare in both tables."""
    known = long_both(spark, data_dir, lambda df, keep: profiling.known_numbers(df, SPREAD_COLUMNS, keep))
    g = profiling.spread_summary(known, ["source_table", "column_name"])
    return table_columns(spark, SPREAD_COLUMNS).join(g, ["source_table", "column_name"], "left") \
        .select("source_table", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "gmd", "info")


def describe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value listings of every column of both tables."""
    return per_table(spark, data_dir, lambda df: profiling.describe_values(df, df.columns))


def structure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column position, type and distinct count, as stored."""
    return union_all([profiling.structure_summary(stored_table(spark, data_dir, t)).select(
        F.lit(t).alias("source_table"), "*") for t in TABLES])


def fare_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty-bin tables of fare and fare per person, raw and logged."""
    df = passengers(spark, data_dir, TRAIN)
    df = attach_group_count(df, ["Ticket"], "GroupSize")
    fare = F.when(~F.isnan("Fare"), F.col("Fare"))
    share = per_member_share(fare, F.col("GroupSize"))
    measures = {"fare": fare, "log_fare": log1p_fare(fare),
                "fare_per_person": share, "log_fare_per_person": log1p_fare(share)}
    return profiling.histogram(df, measures, bins)


def _spread_sql() -> str:
    parts = []
    for t, cte in (("passengers_train", DISTINCT_TRAIN_SQL), ("passengers_test", DISTINCT_TEST_SQL)):
        for c in SPREAD_COLUMNS:
            parts.append(f"""SELECT '{t}' AS source_table, '{c}' AS column_name, n,
  CASE WHEN n >= 2 THEN 2 * s / (n * (n - 1.0)) END AS gmd,
  CASE WHEN n >= 2 THEN (1 - cube) / (1 - 1 / (n * n * 1.0)) END AS info
FROM (SELECT coalesce(max(n), 0) AS n, sum(v * c * (2 * cc - c - n)) AS s, sum(power(c / n, 3)) AS cube
      FROM (SELECT v, c, sum(c) OVER (ORDER BY v) AS cc, sum(c) OVER () AS n
            FROM (SELECT {c} AS v, count(*) * 1.0 AS c FROM ({cte})
                  WHERE {c} IS NOT NULL AND NOT isnan({c}) GROUP BY {c})))""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SPREAD_SQL = _spread_sql()

FARE_HISTOGRAMS_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
g AS (SELECT *, count(*) OVER (PARTITION BY Ticket) AS gs FROM p),
m AS (
  SELECT 'fare' AS measure, Fare AS x FROM g
  UNION ALL SELECT 'log_fare', ln(1 + Fare) FROM g
  UNION ALL SELECT 'fare_per_person', Fare / gs FROM g
  UNION ALL SELECT 'log_fare_per_person', ln(1 + Fare / gs) FROM g
), k AS (SELECT * FROM m WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT measure, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 19.0 AS w FROM k GROUP BY measure),
bins AS (
  SELECT r.measure, CAST(b.i AS INT) AS bin,
         CASE WHEN hi = lo THEN lo ELSE lo + (b.i - 0.5) * w END AS lower,
         CASE WHEN hi = lo THEN lo ELSE lo + (b.i + 0.5) * w END AS upper
  FROM r, range(20) b(i) WHERE hi > lo OR b.i = 0
), c AS (
  SELECT k.measure, CASE WHEN hi = lo THEN 0
                    ELSE least(greatest(CAST(ceil((x - lo) / w - 0.5) AS INT), 0), 19) END AS bin,
         count(*) AS n
  FROM k JOIN r USING (measure) GROUP BY ALL
)
SELECT bins.measure, bins.bin, lower, upper, coalesce(n, 0) AS n FROM bins LEFT JOIN c USING (measure, bin)
"""


def rank_by_frequency(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k tickets by labeled passengers, ties by ticket text."""
    from pyspark.sql import Window
    df = passengers(spark, data_dir, TRAIN).filter(F.col("Ticket").isNotNull())
    top = df.groupBy("Ticket").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("Ticket").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("Ticket").asc()))
    return top.select(rank.cast("int").alias("rank"), "Ticket", "n")


RANK_BY_FREQUENCY_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Ticket) AS INT) AS rank, Ticket, count(*) AS n
FROM p WHERE Ticket IS NOT NULL GROUP BY Ticket ORDER BY n DESC, Ticket LIMIT 10
"""
