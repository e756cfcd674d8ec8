"""Approximate profiles for very large tables: sketch quantiles, HyperLogLog
distinct counts, sketch-median fills and heavy-hitter tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.operators.approx import approx_quantiles, heavy_hitters
from shipwright.operators.profiling import QUANTILES, melt
from shipwright.plans.common import passengers, per_table
from shipwright.sources.tables import TEST, TRAIN, read_table


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of Age and Fare in both tables (rank error 1e-4)."""
    def profile(df):
        known = melt(df, ["Age", "Fare"]).filter(~F.col("missing")).select("column_name", "number_value")
        q = approx_quantiles(known, ["column_name"], "number_value", QUANTILES)
        cols = spark.createDataFrame([("Age",), ("Fare",)], "column_name string")
        return cols.join(q, "column_name", "left").select(
            "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *QUANTILES)
    return per_table(spark, data_dir, profile)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of known values of every column (1% target error).

    Repeated rows cannot change a distinct count, so the tables are read as
    stored, without a de-duplicating shuffle. Columns are melted into
    (column_name, value) rows and each value is hashed to 64 bits, so one sketch
    buffer per column serves every type; numbers hash by value (-0.0 as 0.0).
    """
    def count(df):
        m = melt(df, df.columns).filter(~F.col("missing"))
        num = F.when(F.col("number_value") == F.lit(0.0), F.lit(0.0)).otherwise(F.col("number_value"))
        est = m.groupBy("column_name").agg(
            F.approx_count_distinct(F.xxhash64("text_value", num, "whole_value"), 0.01).cast("long").alias("distinct_est"))
        cols = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, __pos int")
        return cols.join(est, "column_name", "left").select(
            "column_name", F.coalesce("distinct_est", F.lit(0)).cast("long").alias("distinct_est"))
    return per_table(spark, data_dir, count, distinct=False)


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing unlabeled fares filled with a sketch median of the known fares."""
    df = passengers(spark, data_dir, TEST).select("PassengerId", "Fare")
    miss = F.col("Fare").isNull() | F.isnan("Fare")
    m = df.filter(~miss).agg(F.percentile_approx("Fare", 0.5, 10_000)).first()[0]
    return df.select("PassengerId", F.when(miss, F.lit(m).cast("double")).otherwise(F.col("Fare")).alias("Fare"),
                     miss.alias("Filled"))


def approx_top_tickets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tickets holding at least 1% of the labeled rows as stored, with their counts."""
    return heavy_hitters(read_table(spark, data_dir, TRAIN), "Ticket", min_share) \
        .select("Ticket", F.col("n").alias("n_est"))


APPROX_TOP_TICKETS_SQL = """
SELECT Ticket, count(*) AS n_est FROM passengers_train WHERE Ticket IS NOT NULL GROUP BY Ticket
HAVING count(*) >= 0.01 * (SELECT count(*) FROM passengers_train)
"""
