"""End-to-end recipes and the model jobs built on them.

``run_basic`` and ``run_extended`` go from the two passenger tables to an output
folder: tuned models, cross-validation reports, predictions as CSV with header
``PassengerId,Survived``, class counts and (extended) importance. The other
jobs here expose one stage each: folds, grids, tuning reports, feature rows,
design columns, imputed ages and holdout scores.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.functions.text import extract_deck, extract_title
from shipwright.operators.folds import assign_folds
from shipwright.operators.forest import unscaled_importance
from shipwright.operators.metrics import classification_metrics, regression_metrics
from shipwright.operators.profiling import missing_count
from shipwright.operators.tuning import grid_candidates
from shipwright.plans.common import passengers
from shipwright.plans.models import (AgeImputer, ForestSettings, Features, SurvivalModel, basic_design,
                                     basic_features, basic_rows, extended_design, extended_features, extended_levels,
                                     extended_rows, fit_age_imputer, fit_survival, survival_forest, with_logged_fare,
                                     with_raw_fare)
from shipwright.session import checkpointed, stored, work_dir
from shipwright.sources.csv import read_csv, write_csv
from shipwright.sources.tables import TEST, TRAIN, read_table

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = "PassengerId bigint, Survived int"
#: Columns that the basic recipe doesn't look at.
BASIC_UNUSED = ("Name", "Ticket")


@dataclass
class RecipeRun:
    out_dir: str
    features: Features
    survival: SurvivalModel
    predictions: DataFrame
    class_counts: DataFrame
    importance: DataFrame | None = None


_RUNS: dict = {}


def _input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and modification times of the input tables' files, so a finished run
    is reused only while its inputs are unchanged."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for t in (TRAIN, TEST):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{t}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        sig.append((t, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(sig)


def _reusable(spark: SparkSession, kind: str, data_dir: str, settings: ForestSettings, build):
    """Run ``build`` once per session for the same recipe, inputs and settings.

    Model jobs that only need a fitted recipe (importance, holdout scores,
    scoring manifests) then apply the saved models instead of refitting them.
    """
    key = (spark.sparkContext.applicationId, kind, data_dir.rstrip("/"), repr(settings), _input_signature(spark, data_dir))
    run = _RUNS.get(key)
    if run is not None:
        jvm = spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{run.out_dir}/predictions/_SUCCESS")
        if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
            return run
    run = build()
    _RUNS[key] = run
    return run


def _stored_passengers(spark: SparkSession, data_dir: str, table: str, *unused: str) -> DataFrame:
    """``passengers`` without ``unused`` columns, stored: a recipe reads them many times, and repeats are then removed once."""
    return stored(passengers(spark, data_dir, table).drop(*unused), table)


def _inputs(spark: SparkSession, data_dir: str, *unused: str) -> tuple[DataFrame, DataFrame]:
    return _stored_passengers(spark, data_dir, TRAIN, *unused), _stored_passengers(spark, data_dir, TEST, *unused)


def _finish(spark: SparkSession, out_dir: str, features: Features, survival: SurvivalModel) -> RecipeRun:
    preds = survival.predict(features.test)
    write_csv(preds, f"{out_dir}/predictions")
    features.age.report.write.mode("errorifexists").parquet(f"{out_dir}/age_cv_report")
    survival.report.write.mode("errorifexists").parquet(f"{out_dir}/survival_cv_report")
    features.age.save(f"{out_dir}/age_model")
    survival.model.write().save(f"{out_dir}/survival_model")
    predictions = read_csv(spark, f"{out_dir}/predictions", PREDICTION_SCHEMA)
    counts = predictions.groupBy("Survived").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("errorifexists").parquet(f"{out_dir}/class_counts")
    for r in counts.collect():
        log.info("predicted class %s: %s passengers", r["Survived"], r["n"])
    return RecipeRun(out_dir, features, survival, predictions, spark.read.parquet(f"{out_dir}/class_counts"))


def fitted_basic(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> RecipeRun:
    """The basic recipe's run for these inputs, fitted once per session."""
    settings = settings or ForestSettings()
    return _reusable(spark, "basic", data_dir, settings, lambda: run_basic(spark, data_dir, settings=settings))


def fitted_extended(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> RecipeRun:
    """The extended recipe's run for these inputs, fitted once per session."""
    settings = settings or ForestSettings()
    return _reusable(spark, "extended", data_dir, settings, lambda: run_extended(spark, data_dir, settings=settings))


def fitted_extended_models(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None) -> tuple[str, list[str]]:
    """The folder with the extended recipe's saved models, and the names of the design's columns.

    The models learn from the labeled table alone, which is all that is read if the recipe hasn't run in this session yet.
    """
    settings = settings or ForestSettings()
    key = (spark.sparkContext.applicationId, "extended", data_dir.rstrip("/"), repr(settings), _input_signature(spark, data_dir))
    run = _RUNS.get(key)
    if run is not None:
        return run.out_dir, run.survival.feature_names
    rows = with_raw_fare(_stored_passengers(spark, data_dir, TRAIN), "train")
    age = fit_age_imputer(rows, settings, strict=False)
    train, out_dir = stored(extended_rows(rows, age, None), "features"), work_dir(spark, "extended-models")
    survival = fit_survival(train, extended_design(*extended_levels(train)), settings.extended_grid_length, settings)
    age.save(f"{out_dir}/age_model")
    survival.model.write().save(f"{out_dir}/survival_model")
    return out_dir, survival.feature_names


def run_basic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
              settings: ForestSettings | None = None) -> RecipeRun:
    """``basic_recipe`` on the two passenger tables of a folder."""
    return basic_recipe(*_inputs(spark, data_dir, *BASIC_UNUSED), out_dir, settings)


def basic_recipe(train: DataFrame, test: DataFrame, out_dir: str | None = None,
                 settings: ForestSettings | None = None) -> RecipeRun:
    """Basic recipe: 11 predictors, age forest over 3 candidates, survival forest
    over 5 candidates by 10-fold accuracy, predictions for every unlabeled passenger.

    Each passenger has one row.
    """
    spark = train.sparkSession
    settings = settings or ForestSettings()
    out_dir = out_dir or work_dir(spark, "predict-basic")
    feats = basic_features(train, test, settings)
    tr = stored(feats.train, "features")
    survival = fit_survival(tr, basic_design(), settings.basic_grid_length, settings)
    return _finish(spark, out_dir, feats, survival)


def run_extended(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 settings: ForestSettings | None = None) -> RecipeRun:
    """``extended_recipe`` on the two passenger tables of a folder."""
    return extended_recipe(*_inputs(spark, data_dir), out_dir, settings)


def extended_recipe(train: DataFrame, test: DataFrame, out_dir: str | None = None,
                    settings: ForestSettings | None = None) -> RecipeRun:
    """Extended recipe: 16 predictors expanded to the design matrix, survival
    forest over 10 candidates, predictions, and unscaled importance.

    Each passenger has one row.
    """
    spark = train.sparkSession
    settings = settings or ForestSettings()
    out_dir = out_dir or work_dir(spark, "predict-extended")
    feats = extended_features(train, test, settings)
    tr = stored(feats.train, "features")
    titles, decks = extended_levels(tr)
    design = extended_design(titles, decks)
    survival = fit_survival(tr, design, settings.extended_grid_length, settings)
    run = _finish(spark, out_dir, feats, survival)
    forest = survival.model.stages[-1]
    imp = unscaled_importance(spark, forest, survival.feature_names, f"{out_dir}/forest_nodes")
    imp.write.mode("errorifexists").parquet(f"{out_dir}/feature_importance")
    run.importance = spark.read.parquet(f"{out_dir}/feature_importance")
    return run


# ---------------------------------------------------------------- jobs

def predict_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival predictions of the basic recipe, read back from its CSV output."""
    return run_basic(spark, data_dir).predictions


def predict_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival predictions of the extended recipe, read back from its CSV output."""
    return run_extended(spark, data_dir).predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled Gini importance of the final extended forest, ranked."""
    return fitted_extended(spark, data_dir).importance


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_outcomes").dropDuplicates(["PassengerId"]) \
        .select("PassengerId", F.col("Survived").alias("__outcome"))


def majority_share(spark: SparkSession, data_dir: str) -> float:
    tr = passengers(spark, data_dir, TRAIN)
    r = tr.groupBy("Survived").count().orderBy(F.col("count").desc()).first()
    total = tr.count()
    return (r["count"] / total) if total else None


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and kappa of the extended recipe's predictions on the hidden outcomes."""
    run = fitted_extended(spark, data_dir)
    scored = classification_metrics(run.predictions.join(_holdout(spark, data_dir), "PassengerId"),
                                    "__outcome", "Survived")
    share = majority_share(spark, data_dir)
    return scored.select("n", "accuracy", "kappa", F.lit(share).cast("double").alias("majority_share"))


def compare_forest_settings(spark: SparkSession, data_dir: str, changes: dict | None = None) -> DataFrame:
    """The extended recipe's forest under other sizes, scored on the hidden outcomes.

    Each of ``changes`` (setting's name to its new value) is tried alone, with the features per split that the recipe chose.
    """
    names = {"trees": "num_trees", "depth": "max_depth", "node_rows": "min_node_rows", "bins": "bins", "row_share": "row_share"}
    changes = changes or {"trees": 40, "depth": 9, "node_rows": 50, "bins": 12, "row_share": 0.3}
    run, base = fitted_extended(spark, data_dir), ForestSettings()
    design = PipelineModel(run.survival.model.stages[:-1])
    train = run.survival.rows.persist()
    test = checkpointed(design.transform(run.features.test.join(_holdout(spark, data_dir), "PassengerId")).select("__outcome", "__features"))
    out = []
    for setting in ["base", *changes]:
        used = base if setting == "base" else replace(base, **{names[setting]: changes[setting]})
        scored = survival_forest(used, train, run.survival.candidate).transform(test)
        values = [F.lit(getattr(used, f)).cast("double" if n == "row_share" else "int").alias(n) for n, f in names.items()]
        out.append(checkpointed(classification_metrics(scored, "__outcome", "__pred").select(F.lit(setting).alias("setting"), *values, "n", "accuracy", "kappa")))
    train.unpersist()
    return reduce(DataFrame.unionByName, out)


def compare_recipes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both recipes scored on the hidden outcomes, one row each."""
    out = []
    for name, fn in (("basic", fitted_basic), ("extended", fitted_extended)):
        run = fn(spark, data_dir)
        m = classification_metrics(run.predictions.join(_holdout(spark, data_dir), "PassengerId"),
                                   "__outcome", "Survived")
        out.append(m.select(F.lit(name).alias("recipe"), "n", "accuracy", "kappa"))
    return out[0].unionByName(out[1])


def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's feature rows for both tables; logs missing counts after filling."""
    train, test = _inputs(spark, data_dir, *BASIC_UNUSED)
    f = basic_features(train, test, ForestSettings())
    rows = f.train.unionByName(f.test)
    out = work_dir(spark, "features-basic")
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    missing_count(rows).write.mode("errorifexists").parquet(f"{out}/missing_after_fill")
    return rows


def features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended recipe's feature rows for both tables."""
    train, test = _inputs(spark, data_dir)
    f = extended_features(train, test, ForestSettings())
    rows = f.train.unionByName(f.test)
    out = work_dir(spark, "features-extended")
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def design_matrix_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended recipe's design columns in long form, from feature rows with ages as given."""
    train, test = _inputs(spark, data_dir)
    f = extended_features(train, test, ForestSettings(), impute_age=False)
    # Levels need two columns of the table as it is, repeats included, and none of the joined features.
    design = extended_design(*extended_levels(read_table(spark, data_dir, TRAIN).select(
        extract_title("Name").alias("Title"), extract_deck("Cabin").alias("Deck"))))
    rows = f.train.unionByName(f.test)
    items = [F.struct(F.lit(name).alias("feature"), F.expr(sql).cast("double").alias("value"))
             for name, sql in design]
    return rows.select("PassengerId", "Split", F.explode(F.array(*items)).alias("m")) \
        .select("PassengerId", "Split", "m.feature", "m.value")


def _age_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = _inputs(spark, data_dir, *BASIC_UNUSED, "Cabin")
    return (train.withColumn("Fare", F.when(~F.isnan("Fare"), F.col("Fare"))),
            test.withColumn("Fare", F.when(~F.isnan("Fare"), F.col("Fare"))))


def fit_age(spark: SparkSession, data_dir: str, settings: ForestSettings | None = None,
            strict: bool = True) -> AgeImputer:
    train, _ = _age_inputs(spark, data_dir)
    return fit_age_imputer(train, settings or ForestSettings(), strict=strict)


def impute_age_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unknown age in both tables filled by one cross-validated forest fitted on
    labeled passengers; the fitted model and its report are kept in the output folder."""
    train, test = _age_inputs(spark, data_dir)
    age = fit_age_imputer(train, ForestSettings(), strict=True)
    out = work_dir(spark, "impute-age")
    age.save(f"{out}/age_model")
    age.report.write.mode("errorifexists").parquet(f"{out}/cv_report")
    rows = age.fill(train).select("PassengerId", F.lit("train").alias("Split"), "Age", "Imputed") \
        .unionByName(age.fill(test).select("PassengerId", F.lit("test").alias("Split"), "Age", "Imputed"))
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def cv_tune_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of the age forest's candidates; the chosen one marked."""
    return fit_age(spark, data_dir).report


def age_imputation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age forest's error on known ages of unlabeled passengers, beside the
    error of always guessing the mean known training age."""
    train, test = _age_inputs(spark, data_dir)
    age = fit_age_imputer(train, ForestSettings(), strict=True)
    known = test.filter(F.col("Age").isNotNull() & ~F.isnan("Age"))
    complete = (F.col("Pclass").isin(1, 2, 3) & F.col("Sex").isNotNull() & F.col("SibSp").isNotNull()
                & F.col("Parch").isNotNull() & F.col("Fare").isNotNull())
    known = known.filter(complete)
    pred = age.model.transform(known).select(F.col("Age").alias("y"), F.col("__age_pred").alias("p"))
    mean_age = train.filter(F.col("Age").isNotNull() & ~F.isnan("Age")).agg(F.avg("Age")).first()[0]
    baseline = pred.agg(F.sqrt(F.avg(F.pow(F.col("y") - F.lit(mean_age), 2)))).first()[0]
    return regression_metrics(pred, "y", "p").select(
        "n", "rmse", "mae", "r2", F.lit(baseline).cast("double").alias("baseline_rmse"))


def cv_tune_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy and kappa of the extended recipe's survival candidates."""
    settings = ForestSettings()
    rows = with_raw_fare(_stored_passengers(spark, data_dir, TRAIN), "train")
    tr = stored(extended_rows(rows, fit_age_imputer(rows, settings, strict=False), None), "features")
    titles, decks = extended_levels(tr)
    return fit_survival(tr, extended_design(titles, decks), settings.extended_grid_length, settings).report


def cv_tune_survival_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy and kappa of the basic recipe's five candidates."""
    settings = ForestSettings()
    rows = with_logged_fare(_stored_passengers(spark, data_dir, TRAIN, *BASIC_UNUSED), "train")
    tr = stored(basic_rows(rows, fit_age_imputer(rows, settings, strict=False), None), "features")
    return fit_survival(tr, basic_design(), settings.basic_grid_length, settings).report


def tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features-per-split candidates of the age, basic and extended forests."""
    from shipwright.plans.categories import factor_levels
    s = ForestSettings()
    lv = factor_levels(spark, data_dir).groupBy("column_name").count().collect()
    counts = {r["column_name"]: r["count"] for r in lv}
    ext_width = 15 + (counts.get("Title", 0) - 1) + (counts.get("Deck", 0) - 1)
    rows = []
    for model, width, length in (("age", 9, s.age_grid_length), ("basic", 12, s.basic_grid_length),
                                 ("extended", ext_width, s.extended_grid_length)):
        rows += [(model, width, c) for c in grid_candidates(width, length)]
    return spark.createDataFrame(rows, "model string, width int, candidate int")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stratified folds of the labeled passengers from seed 666."""
    df = passengers(spark, data_dir, TRAIN).select("PassengerId", "Survived")
    return assign_folds(df, "PassengerId", 10, 666, strata="Survived").select("PassengerId", "fold")


CV_FOLDS_SQL = """
WITH p AS (SELECT DISTINCT PassengerId, Survived FROM passengers_train),
r AS (SELECT PassengerId, row_number() OVER (
        ORDER BY Survived NULLS FIRST, md5('666:' || CAST(PassengerId AS VARCHAR)), PassengerId) AS rk FROM p)
SELECT PassengerId, CAST((rk - 1) % 10 + 1 AS INT) AS fold FROM r
"""
