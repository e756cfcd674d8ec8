"""Values restored from earlier manifest lines, and column types told by the text."""

from datetime import datetime

from shipwright.plans.manifests import COLUMNS, column_types, ingest_manifests, parse_lines, restore_lost_values, restored


def made(spark, files):
    """Manifest lines invented for the test: (file name, day received, lines)."""
    rows = [(name, i + 1, line, datetime(2026, 1, day)) for name, day, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")


def test_gaps_take_the_latest_known_value(spark):
    lines = made(spark, [
        ("a", 1, ["PassengerId,Survived,Age,Cabin", "1,1,30,B1", "1,0,,B2", "2,1,5,C1", "3,,,"]),
        ("b", 2, ["PassengerId,Age,Cabin", '1,NA,""', "2,6,", "2,unknown,D9"])])
    found = {r["PassengerId"]: (r["Survived"], r["Age"], r["Cabin"], r["file_name"], r["restored"]) for r in restored(parse_lines(lines)).collect()}
    assert found == {1: (0, 30.0, "", "b", 2), 2: (1, 6.0, "C1", "b", 2), 3: (None, None, None, "a", 0)}


def test_rows_without_gaps_are_the_ingested_ones(spark, sf_small):
    now = {r["PassengerId"]: r for r in ingest_manifests(spark, sf_small).collect()}
    rows = restore_lost_values(spark, sf_small).collect()
    assert {r["PassengerId"] for r in rows} == set(now) and any(r["restored"] for r in rows)
    for r in rows:
        gaps = [c for c in COLUMNS if now[r["PassengerId"]][c] is None and r[c] is not None]
        assert len(gaps) == r["restored"]
        assert all(r[c] == now[r["PassengerId"]][c] for c in [*COLUMNS, "file_name", "received_at"] if c not in gaps)


def test_types_by_text(spark):
    lines = made(spark, [
        ("a", 1, ["﻿id,age,name,none,note", '1,2.5,"7",,x', "-2,1e3,8,NA, 9", "3,4,9,,", "3,4", '3,4,9,"', ""]),
        ("b", 1, ["id,age"])])
    found = [tuple(r) for r in column_types(lines.union(made(spark, [("c", 1, ["x"])]).selectExpr("file_name", "2", "line", "received_at"))).orderBy("file_name", "position").collect()]
    assert found == [("a", 1, "id", "integer", 3, 0, 0), ("a", 2, "age", "double", 3, 0, 0), ("a", 3, "name", "integer", 3, 0, 0),
                     ("a", 4, "none", "empty", 0, 3, 0), ("a", 5, "note", "text", 2, 1, 2),
                     ("b", 1, "id", "empty", 0, 0, 0), ("b", 2, "age", "empty", 0, 0, 0)]
