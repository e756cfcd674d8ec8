"""Forests that grow together, against separately fitted ones and against a plain search for cuts, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from shipwright.operators import joint_forests
from shipwright.operators.joint_forests import Growth, best_cuts, cross_validate_forests, grow_forests, weighted
from shipwright.operators.metrics import classification_metrics, regression_metrics
from shipwright.operators.tuning import cross_validate
from shipwright.plans.models import ForestSettings, training_rows

NAMES = ["a", "b", "flag", "same", "noise"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(6000):
        a, b, flag, noise = float(rng.normal()), float(rng.integers(0, 9)), float(rng.random() < .2), float(rng.normal())
        value = 30 + 5 * a + 2 * b * flag + float(rng.normal()) * 3
        rows.append((i, 1 + i % 5, a, b, flag, 1.0, noise, value, float(value + rng.normal() * 4 > 31)))
    return spark.createDataFrame(rows, "id long, fold int, a double, b double, flag double, same double, noise double, value double, class double").repartition(3).cache()


@pytest.mark.parametrize("classify", [True, False])
def test_metrics_are_those_of_separate_fits(data, classify):
    label = "class" if classify else "value"
    together = cross_validate_forests(data, NAMES, label, "id", [2, 5], Growth(5, 20, 5, 1), classify)
    estimator = RandomForestClassifier if classify else RandomForestRegressor
    score = classification_metrics if classify else regression_metrics
    vectors = VectorAssembler(inputCols=NAMES, outputCol="x").transform(data).cache()
    apart = cross_validate(
        vectors, lambda c: estimator(featuresCol="x", labelCol=label, numTrees=20, maxDepth=5, seed=1, featureSubsetStrategy=str(c)), [2, 5], 5,
        lambda p: score(p, label, "prediction"))
    assert [(r["candidate"], r["fold"]) for r in together] == [(r["candidate"], r["fold"]) for r in apart]
    for c in (2, 5):
        for metric in ("accuracy", "kappa") if classify else ("rmse", "mae", "r2"):
            mine, theirs = (np.mean([r[metric] for r in rows if r["candidate"] == c]) for rows in (together, apart))
            assert mine == pytest.approx(theirs, abs=.01 if metric == "accuracy" else .025, rel=.02)


def test_results_repeat_and_do_not_depend_on_blocks(data, monkeypatch):
    growth = Growth(5, 4, 3, 1)
    once = cross_validate_forests(data, NAMES, "class", "id", [2, 5], growth, True)
    assert once == cross_validate_forests(data.repartition(7), NAMES, "class", "id", [2, 5], growth, True)
    monkeypatch.setattr(joint_forests, "BLOCK_ROWS", 1500)
    blocks = cross_validate_forests(data, NAMES, "class", "id", [2, 5], growth, True)  # other random draws
    assert np.mean([r["accuracy"] for r in blocks]) == pytest.approx(np.mean([r["accuracy"] for r in once]), abs=.01)


def test_many_blocks_need_few_shuffled_sums(data, monkeypatch):
    growth = Growth(5, 4, 3, 1)
    monkeypatch.setattr(joint_forests, "BLOCK_ROWS", 600)
    blocks, _ = joint_forests.binned(data, NAMES, "class", "id", "fold", growth)
    assert blocks.count() >= 8 and blocks.rdd.getNumPartitions() <= 2  # a partition's blocks are added up before the shuffle
    few = cross_validate_forests(data, NAMES, "class", "id", [2, 5], growth, True)
    monkeypatch.setattr(joint_forests, "TASK_BLOCKS", 1)
    assert few == cross_validate_forests(data, NAMES, "class", "id", [2, 5], growth, True)


def test_trees_keep_to_the_settings(data):
    growth = Growth(5, 3, 4, 1, min_node_rows=300, bins=4, row_share=.5)
    blocks, widths = joint_forests.binned(data, NAMES, "value", "id", "fold", growth)
    assert widths == [4, 4, 2, 1, 4]
    for tree in grow_forests(blocks, widths, [5], growth).values():
        assert 3 <= len(tree.column) <= 15  # 2,400 rows drawn, at least 300 on each side
        assert np.all(tree.column[tree.left[tree.column >= 0]] < 5) and np.isfinite(tree.mean).all()


def test_best_cut_is_that_of_a_plain_search():
    rng = np.random.default_rng(0)
    widths, codes = [3, 1, 5], np.column_stack([rng.integers(0, n, 200) for n in (3, 1, 5)])
    label, weight = rng.normal(size=200) + (codes[:, 2] > 2), rng.integers(0, 4, 200).astype(float)
    spread = np.zeros((2, 1, 9))
    for column, start in enumerate((0, 3, 4)):
        np.add.at(spread[0, 0], start + codes[:, column], weight)
        np.add.at(spread[1, 0], start + codes[:, column], weight * label)
    error = lambda m: (weight[m] * (label[m] - np.average(label[m], weights=weight[m])) ** 2).sum()
    want = min((error(codes[:, c] <= b) + error(codes[:, c] > b), c, b) for c, n in enumerate(widths) for b in range(n - 1))
    cut = best_cuts(spread, widths, 3, Growth(2, 1, 1, 0), [0])
    assert (cut["column"][0], cut["cut"][0]) == want[1:]
    left = codes[:, want[1]] <= want[2]
    assert cut["left"][0] == pytest.approx(np.average(label[left], weights=weight[left]))


def test_squared_correlation_of_large_values(spark):
    rng = np.random.default_rng(1)
    y = 1e8 + rng.normal(size=500)
    p = y + rng.normal(size=500)
    rows = spark.createDataFrame([(1, float(a), float(b)) for a, b in zip(y, p)] + [(2, 3.0, 4.0), (2, 3.0, 5.0)], "g int, y double, p double")
    found = {r["g"]: r["r2"] for r in regression_metrics(rows, "y", "p", ["g"]).collect()}
    assert found[1] == pytest.approx(np.corrcoef(y, p)[0, 1] ** 2, rel=1e-6) and found[2] is None


def test_forests_learn_from_each_row_through_counts(spark):
    rows = spark.range(4000).selectExpr("id as PassengerId", "cast(id % 4 as double) as a", "cast(id % 2 as double) as b", "cast(id % 4 = 3 as double) as __label")
    bins, widths, counts = training_rows(rows, ["a", "b"], ForestSettings(folds=5))
    learnt = weighted(counts)
    assert widths == [4, 2] and counts.count() == 4 and learnt.count() == 20  # the equal rows of a fold are one
    assert learnt.agg({"__weight": "sum"}).first()[0] == 4000
    settings = ForestSettings(num_trees=5, max_depth=2, min_node_rows=600)
    forest = settings.fit(RandomForestClassifier, learnt, 2)
    right = forest.transform(VectorAssembler(inputCols=bins.getOutputCols(), outputCol="__features").transform(bins.transform(rows)))
    assert right.filter("prediction != __label").isEmpty()
    held = min(tree.toDebugString.count("Predict") for tree in forest.trees)
    assert held >= 2  # leaves of about 1,000 rows are allowed, though they hold 5 weighted ones


def test_folds_and_bins_move_each_row_once(spark, monkeypatch):
    plans, kept = [], joint_forests.stored
    monkeypatch.setattr(joint_forests, "stored", lambda rows, name: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or kept(rows, name))
    rows = spark.range(4000).selectExpr("id as PassengerId", "cast(id % 40 as double) as a", "cast(id % 2 as double) as __label")
    _, _, counts = training_rows(rows, ["a"], ForestSettings(folds=5), strata="__label")
    assert counts.selectExpr("sum(aggregate(counts, 0L, (a, b) -> a + b))").first()[0] == 4000
    moved = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line and "codes" not in line and "__b" in line]
    assert len(moved) == 1 and "SortMergeJoin" not in plans[0]  # only to rank rows; where ranks begin is broadcast


def test_bins_come_from_the_same_rows_whatever_the_keys(spark, monkeypatch):
    monkeypatch.setattr(joint_forests, "SAMPLE", 50)
    for key in ("id", "id div 1000", "cast(null as long)"):
        rows = spark.range(2000).selectExpr(f"{key} as k", "cast(id as double) as a" if key == "id" else "cast(id % 3 as double) as a")
        want = sorted({r.a for r in rows.selectExpr("*", "xxhash64(k) as h").orderBy("h", "k").limit(50).collect()})
        found = joint_forests.bin_starts(rows, ["a"], "k", 64)[0]
        assert len(found) == len(want) - 1 and (key != "id" or found == want[1:])
