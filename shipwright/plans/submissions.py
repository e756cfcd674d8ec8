"""Prediction submissions: current predictions, scores, agreement and export.

Runs hand in predictions repeatedly; a later ``submitted_at`` for the same run
and passenger replaces the earlier one, whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.operators.merge import SnapshotTable, latest_per_key
from shipwright.operators.metrics import classification_metrics
from shipwright.session import work_dir
from shipwright.sources.csv import read_csv, write_csv
from shipwright.sources.tables import read_table

KEYS = ["run_id", "PassengerId"]
ORDER = ["submitted_at"]


def current_predictions(submissions: DataFrame) -> DataFrame:
    """Per run and passenger, the latest submitted prediction."""
    return latest_per_key(submissions.select("run_id", "PassengerId", "Survived", "submitted_at"), KEYS, ORDER)


def upsert_latest_predictions(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the submissions into a stored current-predictions table and return it."""
    table = SnapshotTable(spark, table_path or f"{work_dir(spark, 'upsert')}/current_predictions", KEYS, ORDER)
    return table.merge(read_table(spark, data_dir, "submission_runs"))


CURRENT_SQL = """
SELECT run_id, PassengerId, arg_max(Survived, submitted_at) AS Survived, max(submitted_at) AS submitted_at
FROM submission_runs GROUP BY run_id, PassengerId
"""
UPSERT_LATEST_PREDICTIONS_SQL = CURRENT_SQL


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """(PassengerId, __outcome): one hidden outcome per passenger."""
    return outcomes.dropDuplicates(["PassengerId"]).select("PassengerId", F.col("Survived").alias("__outcome"))


def score_runs(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """n, accuracy and kappa of each run's current predictions against outcomes;
    a run without scored passengers gets n 0 and NULL scores."""
    scored = classification_metrics(current.join(outcome_labels(outcomes), "PassengerId"),
                                    "__outcome", "Survived", ["run_id"])
    runs = current.select("run_id").distinct()
    return runs.join(scored, "run_id", "left").select(
        "run_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy", "kappa")


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's current predictions scored against the hidden outcomes."""
    current = current_predictions(read_table(spark, data_dir, "submission_runs"))
    return score_runs(current, read_table(spark, data_dir, "holdout_outcomes"))


SCORE_SUBMISSIONS_SQL = f"""
WITH c AS ({CURRENT_SQL}),
j AS (SELECT c.run_id, c.Survived AS p, h.Survived AS y FROM c JOIN holdout_outcomes h USING (PassengerId)),
m AS (SELECT run_id, count(*) AS n, avg(CASE WHEN p = y THEN 1.0 ELSE 0.0 END) AS accuracy,
             (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE p = 1)
              + count(*) FILTER (WHERE y = 0) * count(*) FILTER (WHERE p = 0)) / (count(*) * count(*)) AS e
      FROM j GROUP BY run_id)
SELECT r.run_id, coalesce(m.n, 0) AS n, m.accuracy,
       CASE WHEN m.e <> 1 THEN (m.accuracy - m.e) / (1 - m.e) END AS kappa
FROM (SELECT DISTINCT run_id FROM submission_runs) r LEFT JOIN m USING (run_id)
"""


def agreement(current: DataFrame) -> DataFrame:
    """Pairwise agreement between runs over passengers both predicted.

    Each passenger's predictions are gathered in order of run, and their pairs are counted; the counts are
    combined before the shuffle. Pairs of runs without a common passenger come from the list of runs.
    """
    def pairs_of(items: str, pair) -> Column:
        return F.explode(F.flatten(F.transform(items, lambda x, i: F.transform(
            F.slice(items, i + 2, F.size(items)), lambda y: pair(x, y)))))

    runs = current.agg(F.array_sort(F.collect_set("run_id")).alias("runs"))
    pairs = runs.select(pairs_of("runs", lambda a, b: F.struct(a.alias("run_a"), b.alias("run_b"))).alias("p")).select("p.*")
    given = current.filter("run_id is not null and Survived is not null").groupBy("PassengerId").agg(
        F.array_sort(F.collect_list(F.struct("run_id", "Survived"))).alias("given"))
    met = given.select(pairs_of("given", lambda a, b: F.struct(
        a["run_id"].alias("run_a"), b["run_id"].alias("run_b"), (a["Survived"] == b["Survived"]).alias("same"))).alias("p"))
    counts = met.select("p.*").groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("same").alias("agree"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return pairs.join(counts, ["run_a", "run_b"], "left").select("run_a", "run_b", zero("n"), zero("agree")).withColumn(
        "share", F.when(F.col("n") > 0, F.col("agree") / F.col("n")))


def submission_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of current predictions for every pair of runs."""
    return agreement(current_predictions(read_table(spark, data_dir, "submission_runs")))


SUBMISSION_AGREEMENT_SQL = f"""
WITH c AS ({CURRENT_SQL}), r AS (SELECT DISTINCT run_id FROM submission_runs),
pr AS (SELECT a.run_id AS run_a, b.run_id AS run_b FROM r a JOIN r b ON a.run_id < b.run_id),
j AS (SELECT x.run_id AS run_a, y.run_id AS run_b, count(*) AS n,
             count(*) FILTER (WHERE x.Survived = y.Survived) AS agree
      FROM c x JOIN c y ON x.PassengerId = y.PassengerId AND x.run_id < y.run_id GROUP BY ALL)
SELECT pr.run_a, pr.run_b, coalesce(j.n, 0) AS n, coalesce(j.agree, 0) AS agree,
       CASE WHEN coalesce(j.n, 0) > 0 THEN j.agree / j.n END AS share
FROM pr LEFT JOIN j USING (run_a, run_b)
"""


def export_run(current: DataFrame, run_id: str, path: str) -> DataFrame:
    """Write one run's current predictions as CSV (header PassengerId,Survived) and
    read them back as integers."""
    spark = current.sparkSession
    rows = current.filter(F.col("run_id") == F.lit(run_id)).select("PassengerId", "Survived")
    write_csv(rows, path)
    return read_csv(spark, path, "PassengerId bigint, Survived int")


def export_run_submission(spark: SparkSession, data_dir: str, run_id: str = "forest-extended-r5",
                          path: str | None = None) -> DataFrame:
    """One run's current predictions exported as a submission folder and read back."""
    current = current_predictions(read_table(spark, data_dir, "submission_runs"))
    return export_run(current, run_id, path or f"{work_dir(spark, 'submission')}/{run_id}")


EXPORT_RUN_SUBMISSION_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT PassengerId, Survived FROM c WHERE run_id = 'forest-extended-r5'
"""
