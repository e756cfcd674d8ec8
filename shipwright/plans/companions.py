"""What passengers on the same ticket tell about each other: survival of companions and the ticket's fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwright.operators.ordered import exact_median
from shipwright.operators.relational import attach_columns, fill_from, split_missing
from shipwright.operators.skew import hot_key_rows, lookup_join
from shipwright.plans.common import DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, SPLITS, passengers
from shipwright.session import checkpointed
from shipwright.sources.tables import TEST, TRAIN


def companion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every passenger, how many labeled companions on the same ticket there are and how many survived.

    A passenger's own label never counts, so the rate can serve as a predictor. Passengers without a ticket
    number count as one party, as in group sizes.
    """
    train = passengers(spark, data_dir, TRAIN).select("PassengerId", "Ticket", F.coalesce(F.col("Survived") == 1, F.lit(False)).cast("long").alias("lived"))
    own = train.select("PassengerId", F.col("Ticket").alias("own_ticket"), F.col("lived").alias("own_lived"), F.lit(1).alias("own"))
    unlabeled = attach_columns(passengers(spark, data_dir, TEST).select("PassengerId", "Ticket"), own, "PassengerId")
    labeled = train.select("PassengerId", "Ticket", F.col("Ticket").alias("own_ticket"), F.col("lived").alias("own_lived"), F.lit(1).alias("own"))
    everyone = labeled.withColumn("Split", F.lit(SPLITS[TRAIN])).unionByName(unlabeled.withColumn("Split", F.lit(SPLITS[TEST])))
    parties = checkpointed(train.groupBy("Ticket").agg(F.count(F.lit(1)).alias("size"), F.sum("lived").alias("alive")))
    met = lookup_join(everyone, parties, ["Ticket"], hot_key_rows(parties, "size", 0.01))
    self_counted = F.col("own").isNotNull() & F.col("own_ticket").eqNullSafe(F.col("Ticket"))
    less = lambda total, own: (F.coalesce(total, F.lit(0)) - F.when(self_counted, F.col(own)).otherwise(0)).cast("long")
    counted = met.select("PassengerId", "Split", less("size", "own").alias("companions"), less("alive", "own_lived").alias("survived"))
    return counted.withColumn("rate", F.when(F.col("companions") > 0, F.col("survived") / F.col("companions")))


COMPANION_SURVIVAL_SQL = f"""
WITH tr AS ({DISTINCT_TRAIN_SQL}),
p AS (SELECT PassengerId, 'train' AS Split, Ticket FROM tr
      UNION ALL SELECT PassengerId, 'test', Ticket FROM ({DISTINCT_TEST_SQL})),
t AS (SELECT Ticket, count(*) AS size, count(*) FILTER (WHERE Survived = 1) AS alive FROM tr GROUP BY Ticket),
c AS (SELECT p.PassengerId, p.Split,
             coalesce(t.size, 0) - CASE WHEN o.PassengerId IS NULL THEN 0 ELSE 1 END AS companions,
             coalesce(t.alive, 0) - CASE WHEN o.Survived = 1 THEN 1 ELSE 0 END AS survived
      FROM p LEFT JOIN t ON p.Ticket IS NOT DISTINCT FROM t.Ticket
             LEFT JOIN tr o ON o.PassengerId = p.PassengerId AND o.Ticket IS NOT DISTINCT FROM p.Ticket)
SELECT PassengerId, Split, companions, survived, CASE WHEN companions > 0 THEN survived / companions END AS rate FROM c
"""


def fill_fare_from_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fares taken from companions, as a ticket has one price, else from the median of the passenger's table.

    ``source`` tells where the fare comes from: given, ticket or table. Filled fares never feed others.
    """
    columns = ["PassengerId", "Ticket", F.col("Fare").cast("double").alias("Fare")]
    train, test = (passengers(spark, data_dir, t).select(*columns, F.lit(SPLITS[t]).alias("Split")) for t in (TRAIN, TEST))
    missing, known = split_missing(checkpointed(train.unionByName(test)), "Fare")
    # Who is in both tables counts once, with the labeled row.
    labeled = train.select("PassengerId")
    once = known.filter(F.col("Split") == SPLITS[TRAIN]).unionByName(
        known.filter(F.col("Split") == SPLITS[TEST]).join(labeled, "PassengerId", "left_anti"))
    wanted = missing.select("Ticket").distinct()
    by_ticket = exact_median(once.join(wanted, "Ticket", "left_semi"), ["Ticket"], "Fare").select("Ticket", F.col("median").alias("Fare"))
    by_table = exact_median(known, ["Split"], "Fare").select("Split", F.col("median").alias("Fare"))

    left, from_ticket = split_missing(fill_from(missing, by_ticket, "Ticket", "Fare"), "Fare")
    from_table = fill_from(left, by_table, "Split", "Fare")
    parts = [(known, F.lit("given")), (from_ticket, F.lit("ticket")), (from_table, F.when(F.col("Fare").isNotNull(), "table"))]
    given, ticket, table = (rows.select("PassengerId", "Split", "Fare", source.alias("source")) for rows, source in parts)
    return given.union(ticket).union(table)


FILL_FARE_FROM_TICKET_SQL = f"""
WITH tr AS ({DISTINCT_TRAIN_SQL}),
p AS (SELECT PassengerId, 'train' AS Split, Ticket, CASE WHEN NOT isnan(Fare) THEN Fare END AS Fare FROM tr
      UNION ALL
      SELECT PassengerId, 'test', Ticket, CASE WHEN NOT isnan(Fare) THEN Fare END FROM ({DISTINCT_TEST_SQL})),
k AS (SELECT Ticket, quantile_cont(Fare, 0.5) AS med FROM p
      WHERE Fare IS NOT NULL AND (Split = 'train' OR PassengerId NOT IN (SELECT PassengerId FROM tr)) GROUP BY Ticket),
s AS (SELECT Split, quantile_cont(Fare, 0.5) AS med FROM p WHERE Fare IS NOT NULL GROUP BY Split)
SELECT p.PassengerId, p.Split, coalesce(p.Fare, k.med, s.med) AS Fare,
       CASE WHEN p.Fare IS NOT NULL THEN 'given' WHEN k.med IS NOT NULL THEN 'ticket' WHEN s.med IS NOT NULL THEN 'table' END AS source
FROM p LEFT JOIN k ON k.Ticket = p.Ticket LEFT JOIN s ON s.Split = p.Split
"""
