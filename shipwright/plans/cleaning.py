"""Both passenger tables with one spelling per category and NULL for every gap, and a log of what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.functions.missing import blank_to_null
from shipwright.operators.relational import update_where
from shipwright.plans.common import DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, SPLITS, TABLES, passengers, union_all
from shipwright.session import work_dir
from shipwright.sources.tables import PASSENGER_FIELDS

#: Blanks dropped at the ends of a category before its spelling is judged.
BLANKS = " \t\r\n"


def clean_values() -> dict[str, Column]:
    """What each column that may hold dirt should hold instead."""
    plain = lambda c: F.lower(F.btrim(F.col(c), F.lit(BLANKS)))
    return {
        "Sex": F.when(plain("Sex").isin("male", "female"), plain("Sex")).otherwise(blank_to_null("Sex")),
        "Embarked": F.when(plain("Embarked").isin("c", "q", "s"), F.upper(plain("Embarked"))).otherwise(blank_to_null("Embarked")),
        "Cabin": blank_to_null("Cabin"),
        "Age": F.when(~F.isnan("Age"), F.col("Age")),
        "Fare": F.when(~F.isnan("Fare"), F.col("Fare")),
    }


def cleaned(df: DataFrame) -> DataFrame:
    """``df`` with clean values, and ``changes``: column, old and new value of each cell that differs."""
    values = clean_values()
    differs = {c: ~F.col(c).eqNullSafe(value) for c, value in values.items()}
    changes = [F.when(differs[c], F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old"), value.cast("string").alias("new")))
               for c, value in values.items()]
    df = df.withColumn("changes", F.filter(F.array(*changes), lambda x: x.isNotNull()))
    for c, value in values.items():
        df = update_where(df, c, differs[c], value)
    return df


def clean_passengers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both cleaned tables and ``changes``, the log of changed cells, into ``out_dir``; return all passengers.

    ``changed`` counts a passenger's changed cells. Cleaning a clean table changes nothing.
    """
    out_dir = out_dir or work_dir(spark, "clean")
    found, log = [], []
    for table in TABLES:
        cleaned(passengers(spark, data_dir, table)).write.parquet(f"{out_dir}/{table}")
        rows = spark.read.parquet(f"{out_dir}/{table}")
        log.append(rows.select(F.lit(table).alias("source_table"), "PassengerId", F.explode("changes").alias("change")).select(
            "source_table", "PassengerId", "change.*"))
        if "Survived" not in rows.columns:
            rows = rows.withColumn("Survived", F.lit(None).cast("int"))
        columns = [f.name for f in PASSENGER_FIELDS if f.name != "PassengerId"]
        found.append(rows.select("PassengerId", F.lit(SPLITS[table]).alias("Split"), *columns, F.size("changes").alias("changed")))
    union_all(log).write.parquet(f"{out_dir}/changes")
    return union_all(found)


_PLAIN = "lower(trim({0}, ' ' || chr(9) || chr(10) || chr(13)))"
CLEAN_PASSENGERS_SQL = f"""
WITH p AS (
  SELECT PassengerId, 'train' AS Split, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM ({DISTINCT_TRAIN_SQL})
  UNION ALL
  SELECT PassengerId, 'test', NULL, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
  FROM ({DISTINCT_TEST_SQL})
), c AS (
  SELECT *, CASE WHEN {_PLAIN.format("Sex")} IN ('male', 'female') THEN {_PLAIN.format("Sex")} ELSE nullif(Sex, '') END AS sex2,
         CASE WHEN {_PLAIN.format("Embarked")} IN ('c', 'q', 's') THEN upper({_PLAIN.format("Embarked")}) ELSE nullif(Embarked, '') END AS port2,
         CASE WHEN NOT isnan(Age) THEN Age END AS age2, CASE WHEN NOT isnan(Fare) THEN Fare END AS fare2 FROM p)
SELECT PassengerId, Split, Survived, Pclass, Name, sex2 AS Sex, age2 AS Age, SibSp, Parch, Ticket, fare2 AS Fare,
       nullif(Cabin, '') AS Cabin, port2 AS Embarked,
       CAST((Sex IS DISTINCT FROM sex2)::INT + (Embarked IS DISTINCT FROM port2)::INT + (Cabin IS NOT DISTINCT FROM '')::INT
            + (Age IS DISTINCT FROM age2)::INT + (Fare IS DISTINCT FROM fare2)::INT AS INT) AS changed
FROM c
"""
