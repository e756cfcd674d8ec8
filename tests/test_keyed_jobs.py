"""Positions without one big sort, refused repeated keys, and the files that cleaning and submissions leave."""

import csv

import pytest
from pyspark.sql import functions as F

from shipwright.operators.positions import level_codes, with_positions
from shipwright.operators.relational import attach_columns, fill_from
from shipwright.plans.cleaning import clean_passengers, cleaned
from shipwright.plans.ensembles import complete_submission, majority


def test_positions_and_codes(spark):
    rows = with_positions(spark.range(5000).select((4999 - F.col("id")).alias("id")).repartition(6), ["id"]).collect()
    assert len(rows) == 5000 and all(r["position"] == r["id"] + 1 for r in rows)
    assert with_positions(spark.range(0), ["id"]).count() == 0
    levels = spark.range(3000).select(F.pmod("id", F.lit(2)).alias("kind"), F.format_string("v%05d", "id").alias("level"))
    codes = {(r["kind"], r["level"]): r["code"] for r in level_codes(levels, "level", "kind").collect()}
    assert codes == {(i % 2, f"v{i:05d}"): i // 2 + 1 for i in range(3000)}


def test_repeated_keys_are_refused(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (None, None)], "id int, x double")
    other = spark.createDataFrame([(1, 7.0), (None, 1.0), (None, 2.0)], "id int, x double")
    assert sorted(map(tuple, fill_from(df, other, "id", "x").collect()), key=str) == [(1, 7.0), (2, 5.0), (None, None)]
    for use in (lambda o: fill_from(df, o, "id", "x"), lambda o: attach_columns(df, o.withColumnRenamed("x", "y"), "id")):
        with pytest.raises(Exception, match="repeated key"):
            use(other.union(other)).collect()


def test_cleaning_logs_each_change_and_is_final(spark, sf_odd, tmp_path):
    found = clean_passengers(spark, sf_odd, str(tmp_path))
    log = spark.read.parquet(str(tmp_path / "changes"))
    assert log.count() == found.agg(F.sum("changed")).first()[0] > 0
    assert log.filter("old <=> new and old <> 'NaN'").isEmpty()
    assert cleaned(found.drop("changed")).filter("size(changes) > 0").isEmpty()


def test_ties_of_votes(spark):
    runs = [("a", 1, 0, 5), ("b", 1, 1, 5), ("a", 2, 1, 9), ("b", 2, 0, 5), ("a", 3, 0, 1), ("b", 3, 0, 2), ("c", 3, 1, 3), ("a", 4, None, 1)]
    current = spark.createDataFrame(runs, "run_id string, PassengerId long, Survived int, submitted_at int")
    assert sorted(map(tuple, majority(current).collect())) == [(1, 2, 1, 1), (2, 2, 1, 1), (3, 3, 1, 0)]


def test_submission_file_matches_its_line_numbers(spark, sf_small, tmp_path):
    rows = complete_submission(spark, sf_small, str(tmp_path / "submission.csv")).collect()
    with open(tmp_path / "submission.csv", newline="") as file:
        lines = list(csv.reader(file))
    assert lines[0] == ["PassengerId", "Survived"] and len(lines) == len(rows) + 1
    assert all(lines[r["line_no"] - 1] == [str(r["PassengerId"]), str(r["Survived"])] for r in rows)
