"""Jobs without an exact SQL statement, checked against brute force or their laws."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shipwright.operators.approx import heavy_hitters
from shipwright.operators.folds import assign_folds
from shipwright.operators.merge import SnapshotTable, latest_per_key
from shipwright.plans import approx, categories, profiles, quality, submissions
from shipwright.sources.manifests import parse_data_lines
from shipwright.sources.tables import read_table


def pdf(data_dir, table):
    return pd.read_parquet(os.path.join(data_dir, f"{table}.parquet")).drop_duplicates("PassengerId")


def test_folds_balanced_and_reproducible(spark):
    rows = [(i, i % 3 == 0) for i in range(1, 1003)]
    df = spark.createDataFrame(rows, "id long, s boolean")
    a = {r.id: r.fold for r in assign_folds(df, "id", 10, 666, strata="s").collect()}
    b = {r.id: r.fold for r in assign_folds(df.repartition(7).orderBy(F.rand(3)), "id", 10, 666, strata="s").collect()}
    assert a == b
    for s in (True, False):
        sizes = pd.Series([a[i] for i, st in rows if st == s]).value_counts()
        assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1


def test_heavy_hitters_match_brute_force(spark):
    keys = ["HOT"] * 300 + ["warm"] * 40 + [f"k{i}" for i in range(660)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "t string").repartition(5)
    got = {r.t: r.n for r in heavy_hitters(df, "t", 0.03).collect()}
    assert got == {"HOT": 300, "warm": 40}


def test_missing_and_describe_counts_laws(spark, sf_odd):
    mc = profiles.missing_count(spark, sf_odd).toPandas()
    dc = profiles.describe_counts(spark, sf_odd).toPandas()
    for t in ("passengers_train", "passengers_test"):
        p = pdf(sf_odd, t)
        m = mc[mc.source_table == t].set_index("column_name")
        d = dc[dc.source_table == t].set_index("column_name")
        for c in p.columns:
            s = p[c]
            miss = s.isna() | (s == "") if s.dtype == object else s.isna()
            assert m.loc[c, "missing"] == miss.sum() and m.loc[c, "rows"] == len(p)
            assert d.loc[c, "known"] + d.loc[c, "missing"] == len(p)
            assert d.loc[c, "distinct_values"] == s[~miss].nunique()


def test_describe_spread_matches_all_pairs(spark, sf_small):
    out = profiles.describe_spread(spark, sf_small).toPandas().set_index(["source_table", "column_name"])
    for t in ("passengers_train", "passengers_test"):
        p = pdf(sf_small, t)
        for c in ("Age", "Fare"):
            x = p[c].dropna().to_numpy()
            n = len(x)
            gmd = np.abs(x[:, None] - x[None, :]).sum() / (n * (n - 1))
            counts = pd.Series(x).value_counts().to_numpy()
            info = (1 - ((counts / n) ** 3).sum()) / (1 - 1 / n ** 2)
            assert out.loc[(t, c), "gmd"] == pytest.approx(gmd, rel=1e-9)
            assert out.loc[(t, c), "info"] == pytest.approx(info, rel=1e-9)


def test_describe_values_extremes(spark, sf_odd):
    out = profiles.describe_values(spark, sf_odd).toPandas()
    p = pdf(sf_odd, "passengers_train")
    names = sorted(set(p["Name"].dropna()) - {""})
    low = out[(out.source_table == "passengers_train") & (out.column_name == "Name") & (out.kind == "lowest")]
    assert list(low.sort_values("rank").text_value) == names[:5]
    sexes = out[(out.source_table == "passengers_train") & (out.column_name == "Sex")]
    assert set(sexes.kind) == {"value"} and abs(sexes.share.sum() - 1) < 1e-9


def test_structure_summary(spark, sf_odd):
    out = profiles.structure_summary(spark, sf_odd).toPandas()
    raw = pd.read_parquet(os.path.join(sf_odd, "passengers_test.parquet"))
    t = out[out.source_table == "passengers_test"].set_index("column_name")
    assert list(t.sort_values("position").index) == list(raw.columns)
    assert t.loc["Fare", "type"] == "double" and t.loc["PassengerId", "type"] == "bigint"
    assert (t["rows"] == len(raw)).all()
    assert t.loc["Ticket", "distinct_values"] == raw["Ticket"].nunique()


def test_fare_histogram_law(spark, sf_small):
    out = profiles.fare_histograms(spark, sf_small).toPandas()
    known = pdf(sf_small, "passengers_train")["Fare"].notna().sum()
    for m, g in out.groupby("measure"):
        assert len(g) == 20 and g.n.sum() == known


def test_title_census_law(spark, sf_odd):
    out = categories.title_census(spark, sf_odd).toPandas()
    for (mode, split), g in out.groupby(["mode", "Split"], dropna=False):
        t = "passengers_train" if split == "train" else "passengers_test"
        assert g.n.sum() == len(pdf(sf_odd, t))


def test_csv_round_trip_exact(spark, sf_odd):
    got = quality.csv_round_trip(spark, sf_odd).toPandas().sort_values("PassengerId", kind="stable")
    raw = pd.read_parquet(os.path.join(sf_odd, "passengers_test.parquet")).sort_values("PassengerId", kind="stable")
    assert len(got) == len(raw)
    for c in ("Name", "Sex", "Ticket"):
        assert got[c].tolist() == raw[c].tolist()
    for c in ("Cabin", "Embarked"):
        assert [None if v in ("", None) else v for v in got[c]] == [None if v in ("", None) else v for v in raw[c]]
    assert np.array_equal(got["Fare"].to_numpy(), raw["Fare"].to_numpy(), equal_nan=True)


def test_approx_bounds(spark, sf_odd):
    q = approx.approx_numeric_profile(spark, sf_odd).toPandas()
    for _, r in q.iterrows():
        x = np.sort(pdf(sf_odd, r.source_table)[r.column_name].dropna().to_numpy())
        n = len(x)
        assert r.n == n
        for name, p in (("p05", .05), ("p25", .25), ("p50", .5), ("p95", .95)):
            ranks = np.nonzero(x == r[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1
    d = approx.approx_distinct_counts(spark, sf_odd).toPandas()
    for _, r in d.iterrows():
        s = pd.read_parquet(os.path.join(sf_odd, f"{r.source_table}.parquet"))[r.column_name]
        s = s[s.notna() & (s != "")] if s.dtype == object else s.dropna()
        assert abs(r.distinct_est - s.nunique()) <= 0.05 * s.nunique() + 1


def test_validate_and_dedupe(spark, sf_odd):
    v = quality.validate_passengers(spark, sf_odd).toPandas()
    assert set(v[v.column_name == "Sex"].text_value) == {"Male", "female "}
    d = quality.dedupe_passengers(spark, sf_odd)
    assert d.count() == d.select("PassengerId").distinct().count() == len(pdf(sf_odd, "passengers_train"))


def test_manifest_line_rules(spark):
    header = ["PassengerId", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
    # invented manifest lines for the test, covering the broken forms
    lines = [
        (2, '7,3,"Avery, Mr. A ""Kit""",male,NA,0,0,LINE,0,,S\r'),
        (3, 'X8,3,"B, Mr. C",male,20,0,0,T1,5,,S'),
        (4, '9,3rd,"B, Mr. C",male,20,0,0,T1,5,,S'),
        (5, '10,3,"B, Mr. C,male,20,0,0,T1,5,,S'),
        (6, '11,3,"B, Mr. C",male,unknown,0,0,T1,5,,S'),
        (7, '12,3,"B, Mr. C",male,20,0,0,T1,5,S'),
        (8, ''),
        (9, ',3,"",male,.5,0,0,"",5,,S'),
    ]
    df = spark.createDataFrame([("f.csv", n, l, header) for n, l in lines],
                               "file_name string, line_no int, line string, header array<string>") \
        .withColumn("received_at", F.current_timestamp())
    out = {r.line_no: r for r in parse_data_lines(df).collect()}
    assert 8 not in out
    assert out[2].reason is None and out[2].Name == 'Avery, Mr. A "Kit"' and out[2].Age is None
    assert out[2].Embarked == "S" and out[2].Cabin is None
    assert all(out[i].reason is not None for i in (3, 4, 5, 6, 7))
    assert out[9].reason is None and out[9].PassengerId is None and out[9].Name == "" and out[9].Age == 0.5


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    rows = [("r", 1, 0, 5), ("r", 1, 1, 9), ("r", 1, 0, 5), ("r", 2, 1, 1), ("s", 1, 1, 3)]
    df = spark.createDataFrame(rows, "run string, id int, v int, ts int")
    once = sorted(map(tuple, latest_per_key(df, ["run", "id"], ["ts"]).collect()))
    t = SnapshotTable(spark, tempfile.mkdtemp(prefix="snap-", dir="/tmp"), ["run", "id"], ["ts"])
    t.merge(df.filter("ts >= 5"))
    t.merge(df.filter("ts < 5"))
    t.merge(df.filter("ts < 5"))
    assert sorted(map(tuple, t.read().collect())) == once
    assert ("r", 1, 1, 9) in once


def test_stored_table_keeps_small_changes_and_compacts(spark):
    path = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    table = SnapshotTable(spark, path, ["id"], ["ts"], compact_after=3)
    schema, want = "id int, ts int, v string", {}
    for version in range(1, 8):
        rows = [(i, version, f"{version}") for i in range(version, 40, version)]
        want |= {i: v for i, _, v in rows}
        for _ in range(2):  # a batch that runs again changes nothing
            now = table.merge(spark.createDataFrame(rows, schema), version)
        assert {r.id: r.v for r in now.collect()} == want
        assert {r.id for r in table.read(only=spark.createDataFrame([(6,), (99,)], "id int")).collect()} == {6}
    folders = sorted(f.split(".")[0] for f in os.listdir(path))
    assert folders == [f"d={v}" for v in range(1, 8)] + ["v=3", "v=6"]
    assert table._changes.committed()[7] and spark.read.parquet(table._changes.committed()[7]).count() == 5  # only what changed
    assert {r.v for r in table.read(2).collect()} == {"1", "2"} and table.base(1) is None and table.read(99) is None


def test_group_size_laws(spark, sf_odd):
    g = categories.group_size(spark, sf_odd).toPandas()
    for split, part in g.groupby("Split"):
        counts = part.groupby(part.Ticket.fillna("\0")).size()
        sizes = part.groupby(part.Ticket.fillna("\0")).GroupSize.agg(["min", "max"])
        assert (sizes["min"] == sizes["max"]).all() and (sizes["min"] == counts).all()
    assert math.isclose(g[g.Ticket == "LINE"].GroupSize.iloc[0], (g.Ticket == "LINE").sum() / 2, rel_tol=0.5)


def test_read_table_schema(spark, sf_small):
    assert read_table(spark, sf_small, "submission_runs").schema["submitted_at"].dataType.simpleString() == "timestamp"


def test_agreement_over_many_runs_matches_brute_force(spark):
    # Some runs skip passengers, so the counted overlap differs between pairs.
    rng = np.random.default_rng(7)
    rows = []
    for r in range(40):
        for p in range(1, 61):
            if (p + r) % 7 != 0:
                rows.append((f"run{r:02d}", p, int(rng.integers(0, 2))))
    current = spark.createDataFrame(rows, "run_id string, PassengerId long, Survived int").repartition(3)
    got = {(x.run_a, x.run_b): (x.n, x.agree, x.share) for x in submissions.agreement(current).collect()}
    preds = {}
    for run, p, s in rows:
        preds.setdefault(run, {})[p] = s
    runs = sorted(preds)
    want = {}
    for i, a in enumerate(runs):
        for b in runs[i + 1:]:
            both = preds[a].keys() & preds[b].keys()
            agree = sum(preds[a][p] == preds[b][p] for p in both)
            want[(a, b)] = (len(both), agree, agree / len(both) if both else None)
    assert got == want
