"""Shared loading steps for the passenger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.operators.relational import distinct_by_key
from shipwright.sources.tables import TEST, TRAIN, read_table

TABLES = (TRAIN, TEST)
SPLITS = {TRAIN: "train", TEST: "test"}


def passengers(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Distinct passengers of a passenger table: a batch loaded twice counts once."""
    return distinct_by_key(read_table(spark, data_dir, table), ["PassengerId"])


def both(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [(t, passengers(spark, data_dir, t)) for t in TABLES]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def per_table(spark: SparkSession, data_dir: str, fn, distinct: bool = True) -> DataFrame:
    """Run a profiling function on each passenger table, tagging rows with source_table."""
    frames = []
    for t in TABLES:
        df = passengers(spark, data_dir, t) if distinct else read_table(spark, data_dir, t)
        out = fn(df)
        frames.append(out.select(F.lit(t).alias("source_table"), *out.columns))
    return union_all(frames)


def long_both(spark: SparkSession, data_dir: str, melt_fn) -> DataFrame:
    """``melt_fn(df, keep)`` applied to both tables' distinct passengers and stacked,
    tagged with source_table, so one pipeline profiles both tables."""
    frames = [melt_fn(passengers(spark, data_dir, t).withColumn("source_table", F.lit(t)), ["source_table"])
              for t in TABLES]
    return union_all(frames)


def table_columns(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Every (source_table, column_name) pair, in table then column order."""
    return spark.createDataFrame([(t, c) for t in TABLES for c in columns], "source_table string, column_name string")


# Reusable CTE text for the oracle queries: distinct passengers of each table.
DISTINCT_TRAIN_SQL = ("SELECT * FROM passengers_train "
                      "QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1")
DISTINCT_TEST_SQL = ("SELECT * FROM passengers_test "
                     "QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1")
