"""How far unlabeled passengers differ from labeled ones, predictor by predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.functions.text import TITLE_PATTERN
from shipwright.operators.ordered import running_count
from shipwright.operators.profiling import melt
from shipwright.operators.skew import attach_group_count
from shipwright.plans.categories import category_values
from shipwright.plans.common import DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, passengers
from shipwright.session import checkpointed
from shipwright.sources.tables import TEST, TRAIN

NUMBERS = ["Pclass", "Age", "SibSp", "Parch", "Fare", "GroupSize"]
CATEGORIES = ["Sex", "Embarked", "Title", "Deck"]


def _counted(train: DataFrame, test: DataFrame, value: str) -> DataFrame:
    """(column_name, value, a, b): how often each value occurs in either table."""
    both = train.select("column_name", value, F.lit(1).alias("a"), F.lit(0).alias("b")).union(
        test.select("column_name", value, F.lit(0), F.lit(1)))
    return checkpointed(both.groupBy("column_name", value).agg(F.sum("a").alias("a"), F.sum("b").alias("b")))


def number_distance(train: DataFrame, test: DataFrame) -> DataFrame:
    """The largest gap between the two tables' shares of values up to any x, for (column_name, x) rows."""
    steps = _counted(train, test, "x")
    for table in ("a", "b"):
        steps = running_count(checkpointed(steps), ["column_name"], ["x"], table).withColumnsRenamed(
            {"__C": f"upto_{table}", "__n": f"all_{table}"}).select("column_name", "x", "a", "b", *[
                c for t in ("a", "b") if t <= table for c in (f"upto_{t}", f"all_{t}")])
    gap = F.abs(F.try_divide("upto_a", "all_a") - F.try_divide("upto_b", "all_b"))
    return steps.groupBy("column_name").agg(F.max("all_a").alias("known_train"), F.max("all_b").alias("known_test"), F.max(gap).alias("distance"))


def category_distance(train: DataFrame, test: DataFrame) -> DataFrame:
    """Half the summed differences between the two tables' shares of each value, for (column_name, value) rows."""
    counts = _counted(train, test, "value")
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("known_train"), F.sum("b").alias("known_test"))
    gap = F.abs(F.try_divide("a", "known_train") - F.try_divide("b", "known_test"))
    return counts.join(totals, "column_name").groupBy("column_name", "known_train", "known_test").agg((F.sum(gap) / 2).alias("distance"))


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance between labeled and unlabeled passengers in each predictor, from 0 (alike) to 1."""
    tables = [checkpointed(attach_group_count(passengers(spark, data_dir, t), ["Ticket"], "GroupSize")) for t in (TRAIN, TEST)]
    numbers = [melt(t, NUMBERS).filter("not missing").select("column_name", F.col("number_value").alias("x")) for t in tables]
    found = number_distance(*numbers).union(category_distance(*[category_values(t) for t in tables]))
    names = spark.createDataFrame([(c,) for c in NUMBERS + CATEGORIES], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["known_train", "known_test"])


_VALUES = f"""SELECT PassengerId, {{0}} AS side, Pclass, Age, SibSp, Parch, Fare, count(*) OVER (PARTITION BY Ticket) AS GroupSize,
  nullif(Sex, '') AS Sex, nullif(Embarked, '') AS Embarked, nullif(regexp_extract(Name, '{TITLE_PATTERN}', 1), '') AS Title,
  CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END AS Deck FROM ({{1}})"""
TABLE_DRIFT_SQL = f"""
WITH p AS ({_VALUES.format(0, DISTINCT_TRAIN_SQL)} UNION ALL {_VALUES.format(1, DISTINCT_TEST_SQL)}),
n AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, side, CAST({c} AS DOUBLE) AS x FROM p" for c in NUMBERS)}),
s AS (SELECT column_name, x, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
      FROM n WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL),
r AS (SELECT column_name, sum(a) OVER w AS ca, sum(b) OVER w AS cb, sum(a) OVER g AS na, sum(b) OVER g AS nb FROM s
      WINDOW w AS (PARTITION BY column_name ORDER BY x), g AS (PARTITION BY column_name)),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, side, {c} AS v FROM p" for c in CATEGORIES)}),
k AS (SELECT column_name, v, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
      FROM c WHERE v IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(a) OVER (PARTITION BY column_name) AS na, sum(b) OVER (PARTITION BY column_name) AS nb FROM k)
SELECT column_name, CAST(max(na) AS BIGINT) AS known_train, CAST(max(nb) AS BIGINT) AS known_test, max(abs(ca / na - cb / nb)) AS distance
FROM r GROUP BY column_name
UNION ALL
SELECT column_name, CAST(max(na) AS BIGINT), CAST(max(nb) AS BIGINT), sum(abs(a / na - b / nb)) / 2 FROM t GROUP BY column_name
"""
