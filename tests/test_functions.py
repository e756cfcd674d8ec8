"""Column functions and small operators on rows built here, odd cases included."""

import math

import pytest
from pyspark.sql import functions as F

from shipwright.functions import (binary_encode, blank_to_null, extract_deck, extract_title,
                                  ordinal_encode)
from shipwright.operators import profiling
from shipwright.operators.metrics import classification_metrics, regression_metrics
from shipwright.operators.ordered import exact_quantiles, gini_mean_difference
from shipwright.operators.skew import attach_group_count
from shipwright.operators.tuning import grid_candidates


def col_values(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "x string")
    assert col_values(df.select(blank_to_null("x").alias("y")), "y") == [None, " ", None]


def test_titles_unanchored_and_anchored(spark):
    df = spark.createDataFrame([("Avery, Mrs. Sam",), ("Draper, Miss. Sam",), ("Avery, Prof. Sam",),
                                ("Drayvik, Mr. Al",), ("Mssenby, Miss. Jo",), (None,)], "Name string")
    out = df.select(extract_title("Name").alias("u"), extract_title("Name", anchored=True).alias("a")).collect()
    assert [r.u for r in out] == ["Mr", "Dr", None, "Dr", "Ms", None]
    assert [r.a for r in out] == ["Mrs", "Miss", None, "Mr", "Miss", None]


def test_deck_and_unknown(spark):
    df = spark.createDataFrame([("C1 C2",), ("F G1",), ("",), (None,), (" ",)], "Cabin string")
    assert col_values(df.select(extract_deck("Cabin").alias("d")), "d") == ["C", "F", "U", "U", " "]


def test_binary_and_ordinal(spark):
    df = spark.createDataFrame([("male", 1), ("female", 3), ("Male", 4), (None, None)], "s string, c int")
    out = df.select(binary_encode("s", "male").alias("b"), ordinal_encode("c", [1, 2, 3]).alias("o")).collect()
    assert [r.b for r in out] == [1, 0, 0, None]
    assert [r.o for r in out] == [1, 3, None, None]


def test_mode_tie_goes_to_lowest(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "x string")
    r = profiling.column_mode(df, ["x"]).first()
    assert (r["mode"], r["n"]) == ("a", 2)


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profiling.column_median(df, ["x"]).first()
    assert r["median"] == 2.5 and r["n"] == 4


def test_gini_and_info(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (5.0,)], "x double")
    r = gini_mean_difference(df, [], "x").first()
    assert r["gmd"] == pytest.approx(2.0)
    assert r["info"] == pytest.approx(0.9)


def test_histogram_three_bins(spark):
    df = spark.createDataFrame([(float(i),) for i in range(5)], "x double")
    rows = profiling.histogram(df, {"x": F.col("x")}, bins=3).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 2, 1]
    assert [r["lower"] for r in rows] == [-1.0, 1.0, 3.0]
    assert rows[-1]["upper"] == 5.0


def test_group_size_with_hot_and_null_keys(spark):
    rows = [(i, "HOT") for i in range(50)] + [(100, "A"), (101, "A"), (102, None), (103, None), (104, "a")]
    df = spark.createDataFrame(rows, "id long, t string")
    out = {r.id: r.g for r in attach_group_count(df, ["t"], "g", hot_share=0.1).collect()}
    assert out[0] == 50 and out[100] == 2 and out[102] == 2 and out[104] == 1
    assert len(out) == len(rows)


def test_grid_candidates():
    assert grid_candidates(9, 3) == [2, 5, 9]
    assert grid_candidates(12, 5) == [2, 4, 7, 9, 12]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r["rmse"] == pytest.approx(2.160247, rel=1e-6)
    assert r["mae"] == pytest.approx(2.0)
    assert r["r2"] == pytest.approx(1.0)


def test_classification_metrics(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "y int, p int")
    r = classification_metrics(df, "y", "p").first()
    assert r["accuracy"] == pytest.approx(0.75)
    assert r["kappa"] == pytest.approx(0.5)


def test_exact_quantiles_against_definition(spark):
    import random
    rnd = random.Random(7)
    vals = [float(rnd.randint(-40, 40)) / 4 for _ in range(301)] + [1e6, 0.0, -0.0, 1e-300, 8.0, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = {"a": 0.05, "b": 0.5, "c": 0.95}
    r = exact_quantiles(df, [], "x", probs).first()
    s = sorted(vals)
    for name, p in probs.items():
        h = 1 + (len(s) - 1) * p
        lo, hi = s[math.floor(h) - 1], s[math.ceil(h) - 1]
        assert r[name] == pytest.approx(lo + (hi - lo) * (h - math.floor(h)))


def test_relational_helpers(spark):
    from shipwright.operators.relational import attach_columns, fill_from, split_missing, update_where
    df = spark.createDataFrame([(1, 2.0, "a"), (2, None, "b"), (3, float("nan"), "")], "id int, x double, s string")
    missing, known = split_missing(df, "x")
    assert sorted(r.id for r in missing.collect()) == [2, 3] and [r.id for r in known.collect()] == [1]
    upd = update_where(df, "s", F.col("s") == "", F.lit("?"))
    assert sorted(r.s for r in upd.collect()) == ["?", "a", "b"]
    other = spark.createDataFrame([(1, 9.0), (2, 7.0)], "id int, x double")
    filled = {r.id: r.x for r in fill_from(df, other, "id", "x").collect()}
    assert filled[1] == 2.0 and filled[2] == 7.0 and filled[3] is None
    extra = spark.createDataFrame([(1, "z")], "id int, t string")
    assert {r.id: r.t for r in attach_columns(df, extra, "id").collect()} == {1: "z", 2: None, 3: None}
    with pytest.raises(ValueError):
        attach_columns(df, other, "id")


def test_log_buckets_never_decrease(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from shipwright.operators.ordered import log_buckets

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.floats(allow_nan=False, allow_infinity=True, width=64), min_size=2, max_size=200))
    def check(values):
        rows = spark.createDataFrame([(v,) for v in values], "x double") \
            .select("x", log_buckets(F.col("x")).alias("b")).collect()
        ordered = sorted(rows, key=lambda r: (r.x, r.b))
        assert all(a.b <= b.b for a, b in zip(ordered, ordered[1:]))

    check()
    powers = [2.0 ** k for k in range(-60, 60)] + [-(2.0 ** k) for k in range(-60, 60)] + [0.0]
    rows = spark.createDataFrame([(v,) for v in powers], "x double") \
        .select("x", log_buckets(F.col("x")).alias("b")).collect()
    ordered = sorted(rows, key=lambda r: r.x)
    assert all(a.b <= b.b for a, b in zip(ordered, ordered[1:]))
