"""Data quality jobs: domain validation with a quarantine table, de-duplication
of re-ingested rows, and the CSV round trip of a passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.plans.common import DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, passengers, union_all
from shipwright.session import work_dir
from shipwright.sources.csv import read_csv, write_csv
from shipwright.sources.tables import TEST, TEST_SCHEMA, TRAIN, read_table


def violations(df: DataFrame, table: str) -> DataFrame:
    """(source_table, PassengerId, column_name, text_value, number_value) for every
    value outside the domain the recipes rely on."""
    rules = []

    def num(c, bad):
        rules.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text_value"),
                                          F.col(c).cast("double").alias("number_value"))))

    def txt(c, bad):
        rules.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text_value"),
                                          F.lit(None).cast("double").alias("number_value"))))

    if "Survived" in df.columns:
        num("Survived", F.col("Survived").isNull() | ~F.col("Survived").isin(0, 1))
    num("Pclass", F.col("Pclass").isNull() | ~F.col("Pclass").isin(1, 2, 3))
    txt("Sex", F.col("Sex").isNull() | ~F.col("Sex").isin("male", "female"))
    txt("Embarked", F.col("Embarked").isNotNull() & ~F.col("Embarked").isin("C", "Q", "S", ""))
    for c in ("Age", "Fare"):
        num(c, F.col(c).isNotNull() & (F.isnan(c) | (F.col(c) < 0)))
    for c in ("SibSp", "Parch"):
        num(c, F.col(c).isNull() | (F.col(c) < 0))
    for c in ("Name", "Ticket"):
        txt(c, F.col(c).isNull() | (F.col(c) == F.lit("")))
    found = df.select("PassengerId", F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("v"))
    return found.select(F.lit(table).alias("source_table"), "PassengerId", "v.column_name", "v.text_value",
                        "v.number_value")


# The domain rules as SQL predicates, per column: (column, kind of value, bad when).
VALIDATION_RULES_SQL = [
    ("Survived", "number", "Survived IS NULL OR Survived NOT IN (0, 1)"),
    ("Pclass", "number", "Pclass IS NULL OR Pclass NOT IN (1, 2, 3)"),
    ("Sex", "text", "Sex IS NULL OR Sex NOT IN ('male', 'female')"),
    ("Embarked", "text", "Embarked IS NOT NULL AND Embarked NOT IN ('C', 'Q', 'S', '')"),
    ("Age", "number", "Age IS NOT NULL AND (isnan(Age) OR Age < 0)"),
    ("Fare", "number", "Fare IS NOT NULL AND (isnan(Fare) OR Fare < 0)"),
    ("SibSp", "number", "SibSp IS NULL OR SibSp < 0"),
    ("Parch", "number", "Parch IS NULL OR Parch < 0"),
    ("Name", "text", "Name IS NULL OR Name = ''"),
    ("Ticket", "text", "Ticket IS NULL OR Ticket = ''"),
]


def _violations_sql(table: str, source: str, labeled: bool) -> list[str]:
    out = []
    for column, kind, bad in VALIDATION_RULES_SQL:
        if column == "Survived" and not labeled:
            continue
        text = column if kind == "text" else "NULL::VARCHAR"
        number = f"CAST({column} AS DOUBLE)" if kind == "number" else "NULL::DOUBLE"
        out.append(f"SELECT '{table}' AS source_table, PassengerId, '{column}' AS column_name, "
                   f"{text} AS text_value, {number} AS number_value FROM ({source}) WHERE {bad}")
    return out


VALIDATE_PASSENGERS_SQL = "\nUNION ALL\n".join(
    _violations_sql("passengers_train", DISTINCT_TRAIN_SQL, True)
    + _violations_sql("passengers_test", DISTINCT_TEST_SQL, False))


def validate_passengers(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every domain violation in both tables, written to a quarantine table."""
    path = quarantine_path or f"{work_dir(spark, 'validate')}/quarantine"
    out = union_all([violations(passengers(spark, data_dir, t), t) for t in (TRAIN, TEST)])
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dedupe_passengers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The labeled table with repeated rows removed, written out; ``<path>_report`` holds
    the numbers of rows read and removed."""
    path = out_path or f"{work_dir(spark, 'dedupe')}/passengers_train"
    raw = read_table(spark, data_dir, TRAIN)
    passengers(spark, data_dir, TRAIN).write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    given = raw.count()
    spark.createDataFrame([(given, given - out.count())], "rows_read long, rows_removed long").write.mode(
        "errorifexists").parquet(f"{path}_report")
    return out


DEDUPE_PASSENGERS_SQL = DISTINCT_TRAIN_SQL

CSV_ROUND_TRIP_SQL = """
SELECT PassengerId, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, nullif(Cabin, '') AS Cabin,
       nullif(Embarked, '') AS Embarked
FROM passengers_test
"""


def csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The unlabeled table written as CSV files with a header and read back under
    the declared schema. Blank cabins and ports are written as missing."""
    path = path or f"{work_dir(spark, 'csv-round-trip')}/passengers_test"
    rows = read_table(spark, data_dir, TEST)
    write_csv(rows.withColumns({c: F.nullif(c, F.lit("")) for c in ("Cabin", "Embarked")}), path)
    return read_csv(spark, path, TEST_SCHEMA, line_breaks=True)
