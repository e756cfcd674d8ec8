"""Several prediction runs made into one submission: by majority vote, or by the best run for each passenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.operators.positions import with_positions
from shipwright.operators.relational import attach_columns
from shipwright.operators.skew import hot_key_rows, lookup_join
from shipwright.plans.common import DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, passengers
from shipwright.plans.submissions import CURRENT_SQL, SCORE_SUBMISSIONS_SQL, current_predictions, score_runs
from shipwright.session import checkpointed, work_dir
from shipwright.sources.csv import write_csv, write_sorted_csv
from shipwright.sources.tables import TEST, TRAIN, read_table


def majority(current: DataFrame) -> DataFrame:
    """(PassengerId, votes, votes_survived, Survived) from each run's current predictions.

    A tie goes to the latest vote, then to the greatest run_id. Runs without a label for a passenger don't vote.
    """
    last = F.max(F.struct("submitted_at", "run_id", "Survived"))["Survived"]
    votes = current.filter("Survived is not null").groupBy("PassengerId").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("Survived") == 1).alias("votes_survived"), last.alias("last"))
    twice = 2 * F.col("votes_survived")
    label = F.when(twice > F.col("votes"), 1).when(twice < F.col("votes"), 0).otherwise(F.col("last"))
    return votes.select("PassengerId", "votes", "votes_survived", label.cast("int").alias("Survived"))


def ensemble_vote(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The majority vote of all runs, written as a submission (CSV with header PassengerId,Survived) as well."""
    votes = checkpointed(majority(current_predictions(read_table(spark, data_dir, "submission_runs"))))
    write_csv(votes.select("PassengerId", "Survived"), path or f"{work_dir(spark, 'vote')}/submission")
    return votes


ENSEMBLE_VOTE_SQL = f"""
WITH c AS ({CURRENT_SQL}),
v AS (SELECT PassengerId, count(*) AS votes, count(*) FILTER (WHERE Survived = 1) AS votes_survived,
             first(Survived ORDER BY submitted_at DESC, run_id DESC) AS latest FROM c GROUP BY PassengerId)
SELECT PassengerId, votes, votes_survived,
       CAST(CASE WHEN 2 * votes_survived > votes THEN 1 WHEN 2 * votes_survived < votes THEN 0 ELSE latest END AS INT) AS Survived
FROM v
"""


def complete_submission(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One sorted CSV file that names every unlabeled passenger, each predicted by the most accurate run that has them.

    Passengers whom no run predicted get what most labeled passengers of the same sex had. ``line_no`` is the
    passenger's line in the file, whose first line is the header.
    """
    current = checkpointed(current_predictions(read_table(spark, data_dir, "submission_runs")).filter("Survived is not null"))
    scores = score_runs(current, read_table(spark, data_dir, "holdout_outcomes")).select("run_id", "accuracy")
    best = F.min(F.struct(F.col("accuracy").isNull().alias("unscored"), (-F.col("accuracy")).alias("loss"), "run_id", "Survived"))
    chosen = current.join(scores, "run_id").groupBy("PassengerId").agg(best.alias("best")).select(
        "PassengerId", F.col("best.run_id").alias("source"), F.col("best.Survived").alias("predicted"))
    people = attach_columns(passengers(spark, data_dir, TEST).select("PassengerId", "Sex"), chosen, "PassengerId")

    known = passengers(spark, data_dir, TRAIN).filter("Sex is not null").groupBy("Sex")
    usual = checkpointed(known.agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("Survived") == 1).alias("alive")))
    placed = lookup_join(people, usual, ["Sex"], hot_key_rows(usual, "people", 0.01))
    guess = F.coalesce((2 * F.col("alive") > F.col("people")).cast("int"), F.lit(0))
    rows = with_positions(placed.select("PassengerId", F.coalesce("predicted", guess).cast("int").alias("Survived"), "source"), ["PassengerId"])
    rows = checkpointed(rows.select((F.col("position") + 1).alias("line_no"), "PassengerId", "Survived", "source"))
    write_sorted_csv(rows.select("PassengerId", "Survived"), path or f"{work_dir(spark, 'complete')}/submission.csv", ["PassengerId"])
    return rows


COMPLETE_SUBMISSION_SQL = f"""
WITH c AS ({CURRENT_SQL}), s AS ({SCORE_SUBMISSIONS_SQL}),
r AS (SELECT run_id, row_number() OVER (ORDER BY accuracy DESC NULLS LAST, run_id) AS place FROM s),
b AS (SELECT PassengerId, arg_min(c.Survived, place) AS label, arg_min(run_id, place) AS source
      FROM c JOIN r USING (run_id) GROUP BY PassengerId),
x AS (SELECT Sex, 2 * count(*) FILTER (WHERE Survived = 1) > count(*) AS most FROM ({DISTINCT_TRAIN_SQL}) GROUP BY Sex)
SELECT 1 + row_number() OVER (ORDER BY PassengerId) AS line_no, PassengerId,
       CAST(coalesce(b.label, CASE WHEN x.most THEN 1 ELSE 0 END) AS INT) AS Survived, b.source
FROM ({DISTINCT_TEST_SQL}) t LEFT JOIN b USING (PassengerId) LEFT JOIN x USING (Sex)
"""
