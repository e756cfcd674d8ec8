"""Exactness at the edges: small strata, huge counts, long and oddly ended lines, restarted settings."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from shipwright.operators.folds import assign_folds
from shipwright.operators.forest import stable_layout
from shipwright.operators.metrics import scores_from_counts
from shipwright.plans.manifests import ingest
from shipwright.plans.profiles import describe_counts, structure_summary
from shipwright.plans.quality import csv_round_trip, dedupe_passengers
from shipwright.plans.submissions import agreement
from shipwright.sources import manifests
from shipwright.sources.tables import TEST_SCHEMA, TRAIN_SCHEMA, read_table


def test_small_strata_fill_all_folds(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(10)], "id long, label int")
    folds = assign_folds(df, "id", 10, strata="label").collect()
    assert sorted(r["fold"] for r in folds) == list(range(1, 11))


def test_kappa_of_billions_of_rows(spark):
    n = 8_000_000_000
    counts = spark.createDataFrame([(n, n * 3 // 4, n // 2, n // 2, n // 2, n // 2)], "n long, ok long, y1 long, y0 long, p1 long, p0 long")
    row = scores_from_counts(counts).first()
    assert abs(row["accuracy"] - 0.75) < 1e-12 and abs(row["kappa"] - 0.5) < 1e-12


def test_layout_ignores_the_shuffle_setting(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for setting in ("2", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", setting)
            found.append(stable_layout(df, "key", 200).rdd.getNumPartitions())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == [5, 5]


def test_long_quoted_field_and_one_carriage_return(spark):
    name = "x" * 100_000
    df = spark.createDataFrame([(f'"{name}"', "a\r\r")], "raw string, line string")
    row = df.select(manifests.field_value(F.col("raw")).alias("v"), manifests.clean_line(F.col("line"), F.lit(2)).alias("l")).first()
    assert row["v"] == name and row["l"] == "a\r"


def test_agreement_of_many_runs(spark):
    rows = spark.range(1_100).select(F.format_string("r%04d", "id").alias("run_id"), (F.col("id") % 2).alias("PassengerId"),
                                     F.lit(1).alias("Survived"))
    found = agreement(rows).agg(F.count(F.lit(1)), F.sum("n"), F.sum("agree")).first()
    assert tuple(found) == (1_100 * 1_099 // 2, 550 * 549, 550 * 549)


def test_manifest_ingest_can_run_again(spark, tmp_path):
    # Made-up manifest text: one good line, one with an unclosed quote, one with a field missing.
    long_name = "Zed, Mr. " + "x" * 100_000
    lines = ["PassengerId,Name,Age", f'1,"{long_name}",20', '2,"Open,30', '3,"Abe, Mr. B"']
    df = spark.createDataFrame([("f.csv", i + 1, t, datetime(2026, 1, 1)) for i, t in enumerate(lines)],
                               "file_name string, line_no int, line string, received_at timestamp")
    for _ in range(2):
        out = ingest(df, f"{tmp_path}/passengers", f"{tmp_path}/quarantine")
        assert [(r.PassengerId, r.Name, r.Age) for r in out.current.collect()] == [(1, long_name, 20.0)]
        assert sorted((r.line_no, r.reason) for r in out.quarantine.collect()) == [
            (3, "unclosed quote"), (4, "field count differs from header")]


def passenger_table(spark, folder, name, schema, rows, extra=None):
    df = spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)
    (df if extra is None else df.withColumn(extra, F.lit(1))).write.parquet(f"{folder}/{name}.parquet")


def test_csv_keeps_blank_text_and_line_breaks(spark, tmp_path):
    names = ["", None, "two\nlines", "a\r\nb", "end\r", '"', "NA", " , ", "\\", '\\"', "#x"]
    passenger_table(spark, tmp_path, "passengers_test", TEST_SCHEMA,
                    [{"PassengerId": i, "Name": n, "Ticket": n, "Cabin": ""} for i, n in enumerate(names)])
    back = sorted(csv_round_trip(spark, str(tmp_path), f"{tmp_path}/csv").collect())
    assert [(r.Name, r.Ticket, r.Cabin) for r in back] == [(n, n, None) for n in names]


def test_profiles_of_large_ids_and_stored_columns(spark, tmp_path):
    rows = [{"PassengerId": 2 ** 53 + i} for i in range(3)]
    passenger_table(spark, tmp_path, "passengers_train", TRAIN_SCHEMA, rows, "Deck")
    passenger_table(spark, tmp_path, "passengers_test", TEST_SCHEMA, rows)
    counts = {(r.source_table, r.column_name): r.distinct_values for r in describe_counts(spark, str(tmp_path)).collect()}
    assert counts["passengers_train", "PassengerId"] == 3
    found = {(r.source_table, r.column_name): (r.position, r.type, r.distinct_values) for r in structure_summary(spark, str(tmp_path)).collect()}
    assert found["passengers_train", "Deck"] == (13, "int", 1) and found["passengers_test", "PassengerId"] == (1, "bigint", 3)


def test_missing_column_is_named(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "PassengerId").write.parquet(f"{tmp_path}/holdout_outcomes.parquet")
    with pytest.raises(ValueError, match="lacks Survived int"):
        read_table(spark, str(tmp_path), "holdout_outcomes")


def test_removed_rows_are_reported(spark, tmp_path):
    passenger_table(spark, tmp_path, "passengers_train", TRAIN_SCHEMA, [{"PassengerId": i} for i in (1, 1, 1, 2)])
    assert dedupe_passengers(spark, str(tmp_path), f"{tmp_path}/out").count() == 2
    assert tuple(spark.read.parquet(f"{tmp_path}/out_report").first()) == (4, 2)
