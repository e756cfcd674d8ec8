"""Model jobs, judged by invariants: whole outputs, sane ranges, beating baselines."""

import math
import re

import pytest
from pyspark.sql import functions as F

from shipwright.plans import manifests, recipes
from shipwright.plans.models import ForestSettings, fit_age_imputer
from shipwright.sources.tables import  read_table


@pytest.fixture(scope="module")
def extended(spark, sf_small):
    return recipes.fitted_extended(spark, sf_small)


def test_extended_predictions_whole_and_accurate(spark, sf_small, extended):
    preds = extended.predictions
    test_ids = read_table(spark, sf_small, "passengers_test").select("PassengerId").distinct()
    assert preds.count() == test_ids.count() == preds.select("PassengerId").distinct().count()
    assert preds.join(test_ids, "PassengerId", "left_anti").count() == 0
    assert set(r[0] for r in preds.select("Survived").distinct().collect()) <= {0, 1}
    out = read_table(spark, sf_small, "holdout_outcomes").withColumnRenamed("Survived", "y")
    acc = preds.join(out, "PassengerId").agg(F.avg((F.col("y") == F.col("Survived")).cast("double"))).first()[0]
    assert acc >= max(0.70, recipes.majority_share(spark, sf_small))


def test_importance_laws(extended):
    imp = extended.importance.toPandas()
    assert (imp.overall >= 0).all() and abs(imp.share.sum() - 1) < 1e-9
    assert "Sex1" in set(imp[imp["rank"] <= 5].feature)


def test_cv_report_selects_best(extended):
    rep = extended.survival.report.toPandas()
    best = rep.sort_values(["accuracy", "candidate"], ascending=[False, True]).iloc[0]
    assert rep.selected.sum() == 1 and bool(rep.set_index("candidate").loc[best.candidate, "selected"])
    age = extended.features.age.report.toPandas()
    assert age.selected.sum() == 1 and (age.mae <= age.rmse).all()


def test_forest_settings_are_compared(spark, sf_small, extended):
    rows = {r["setting"]: r.asDict() for r in recipes.compare_forest_settings(spark, sf_small).collect()}
    used = ["trees", "depth", "node_rows", "bins", "row_share"]
    assert set(rows) == {"base", *used} and len({r["n"] for r in rows.values()}) == 1
    for name, row in rows.items():
        assert [u for u in used if row[u] != rows["base"][u]] == [name] * (name != "base") and row["accuracy"] >= 0.70
    assert rows["base"]["accuracy"] == recipes.holdout_evaluation(spark, sf_small).first()["accuracy"]


def test_basic_recipe(spark, sf_small):
    run = recipes.fitted_basic(spark, sf_small)
    out = read_table(spark, sf_small, "holdout_outcomes").withColumnRenamed("Survived", "y")
    accuracy = run.predictions.join(out, "PassengerId").agg(F.avg((F.col("y") == F.col("Survived")).cast("double"))).first()[0]
    assert accuracy >= max(0.70, recipes.majority_share(spark, sf_small))
    for table, features in (("passengers_train", run.features.train), ("passengers_test", run.features.test)):
        given = {r.PassengerId: r for r in read_table(spark, sf_small, table).collect()}
        fares = sorted(math.log1p(r.Fare) for r in given.values() if r.Fare is not None)
        median = (fares[(len(fares) - 1) // 2] + fares[len(fares) // 2]) / 2
        rows = features.collect()
        assert sorted(r.PassengerId for r in rows) == sorted(given)
        for f in rows:
            r = given[f.PassengerId]
            assert (f.Pclass, f.Sex, f.SibSp, f.Parch, f.FamilySize, f.HasCabin) == (
                r.Pclass, int(r.Sex == "male"), r.SibSp, r.Parch, r.SibSp + r.Parch + 1, int(bool(r.Cabin)))
            assert (f.EmbarkedC, f.EmbarkedQ, f.EmbarkedS) == tuple(int(r.Embarked == p) for p in "CQS")
            assert math.isclose(f.Fare, median if r.Fare is None else math.log1p(r.Fare)) and f.Age is not None and r.Age in (None, f.Age)


def test_tuning_grid_rows(spark, sf_small, extended):
    found = [tuple(r) for r in recipes.tuning_grid(spark, sf_small).collect()]
    width = len(extended.survival.feature_names)
    spread = lambda n, length: sorted({int(2 + (n - 2) * i / (length - 1) + 1e-9) for i in range(length)})
    assert found == [(m, n, c) for m, n, length in (("age", 9, 3), ("basic", 12, 5), ("extended", width, 10)) for c in spread(n, length)]


def test_ages_filled_within_training_range(spark, sf_small, extended):
    tr = extended.features.train.toPandas()
    te = extended.features.test.toPandas()
    known = read_table(spark, sf_small, "passengers_train").filter(F.col("Age").isNotNull()).toPandas()["Age"]
    for df in (tr, te):
        assert df.Age.notna().all()
        assert df.Age.min() >= known.min() - 1e-9 and df.Age.max() <= known.max() + 1e-9


def test_features_match_plain_python(spark, sf_small, extended):
    titles = "Mr|Mrs|Miss|Master|Don|Rev|Dr|Mme|Ms|Major|Lady|Sir|Mlle|Col|Capt|Countess|Jonkheer"
    for table, features in (("passengers_train", extended.features.train), ("passengers_test", extended.features.test)):
        given = {r.PassengerId: r for r in read_table(spark, sf_small, table).collect()}
        party = {}
        for r in given.values():
            party[r.Ticket] = party.get(r.Ticket, 0) + 1
        fares = sorted(r.Fare for r in given.values() if r.Fare is not None)
        median = (fares[(len(fares) - 1) // 2] + fares[len(fares) // 2]) / 2
        rows = features.collect()
        assert sorted(r.PassengerId for r in rows) == sorted(given)
        for f in rows:
            r, family = given[f.PassengerId], given[f.PassengerId].SibSp + given[f.PassengerId].Parch + 1
            fare = median if r.Fare is None else r.Fare
            title = re.search(titles, r.Name)
            assert (f.Survived, f.Pclass, f.Sex, f.SibSp, f.Parch) == (
                r["Survived"] if table == "passengers_train" else None, r.Pclass, int(r.Sex == "male"), r.SibSp, r.Parch)
            assert (f.EmbarkedC, f.EmbarkedQ, f.EmbarkedS) == tuple(int(r.Embarked == p) for p in "CQS")
            assert (f.HasCabin, f.FamilySize, f.Title, f.Deck, f.GroupSize) == (
                int(bool(r.Cabin)), family, title and title[0], (r.Cabin or "U")[0], party[r.Ticket])
            assert math.isclose(f.Fare, math.log1p(fare)) and math.isclose(f.FarePerPerson, math.log1p(fare / party[r.Ticket]))
            assert f.ChildInFamily == int(f.Age < 15 and family > 1) and r.Age in (None, f.Age)


def test_ingested_manifests_are_scored_once_each(spark, sf_small, extended):
    scored = {r.PassengerId: r for r in manifests.score_ingested_manifests(spark, sf_small).collect()}
    current = {r.PassengerId: r["Survived"] for r in manifests.ingest_manifests(spark, sf_small).collect()}
    assert scored.keys() == current.keys()
    assert all(r.Survived_given == current[k] and r.Survived_pred in (0, 1) for k, r in scored.items())
    labeled = [r for r in scored.values() if r.Survived_given is not None]
    assert sum(r.Survived_given == r.Survived_pred for r in labeled) >= 0.7 * len(labeled)


def test_strict_age_model_names_missing_predictor(spark):
    rows = [(i, 1 + i % 3, "male" if i % 2 else "female", float(20 + i % 30), i % 3, i % 2, float(10 + i), "S")
            for i in range(1, 120)]
    rows.append((999, 2, "male", None, 0, 0, None, "C"))
    df = spark.createDataFrame(rows, "PassengerId long, Pclass int, Sex string, Age double, SibSp int, "
                                     "Parch int, Fare double, Embarked string")
    age = fit_age_imputer(df, ForestSettings(folds=3, num_trees=5, max_depth=3), strict=True)
    with pytest.raises(Exception, match="Fare"):
        age.fill(df).collect()


def test_design_levels_come_from_the_table_alone(spark, sf_small, monkeypatch):
    plans, levels = [], recipes.extended_levels
    monkeypatch.setattr(recipes, "extended_levels", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or levels(rows))
    names = {r.feature for r in recipes.design_matrix_extended(spark, sf_small).select("feature").distinct().collect()}
    assert {"Sex1", "TitleMr", "DeckU"} <= names
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]
