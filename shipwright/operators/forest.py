"""Random-forest helpers: stable training layout and unscaled impurity importance."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def stable_layout(df: DataFrame, key: str, rows_per_partition: int = 100_000) -> DataFrame:
    """Hash-partition by ``key`` and sort within partitions, so a seeded forest sees
    the same rows in the same places on every run (its bootstrap draws are per
    partition and per row position).

    The partition count follows the row count alone, so no session setting changes
    the forest. Small training sets stay in few partitions, which keeps the many
    short jobs of a forest fit cheap; large ones spread over the cluster.
    """
    n = max(1, -(-df.count() // rows_per_partition))
    return df.repartition(n, key).sortWithinPartitions(key)


def unscaled_importance(spark: SparkSession, model: RandomForestClassificationModel,
                        feature_names: list[str], model_path: str) -> DataFrame:
    """Mean decrease in Gini impurity per design column, not normalised.

    For each split node, the impurity decrease weighted by the node's (bootstrap)
    training weight is ``gain * sum(impurityStats)``; these are summed per feature
    and divided by the number of trees. Spark's own ``featureImportances``
    normalises each tree to 1, which hides how much a tree gained. The node table
    is read from the saved model (``model_path``), a Spark job over the forest.
    Returns (feature, overall, share, rank), every design column included.
    """
    model.write().save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data")
    n_trees = len(model.trees)
    splits = (nodes.filter(F.col("nodeData.leftChild") >= 0)
              .select(F.col("nodeData.split.featureIndex").alias("idx"),
                      (F.col("nodeData.gain") * F.aggregate("nodeData.impurityStats", F.lit(0.0),
                                                            lambda a, x: a + x)).alias("dec"))
              .groupBy("idx").agg(F.sum("dec").alias("total")))
    names = spark.createDataFrame(list(enumerate(feature_names)), "idx int, feature string")
    per = names.join(splits, "idx", "left").select(
        "feature", (F.coalesce("total", F.lit(0.0)) / F.lit(float(n_trees))).alias("overall"))
    total = F.sum("overall").over(Window.partitionBy(F.lit(0)))
    rank = F.row_number().over(Window.orderBy(F.col("overall").desc(), F.col("feature").asc()))
    return per.select("feature", "overall",
                      F.when(total > 0, F.col("overall") / total).otherwise(F.lit(0.0)).alias("share"),
                      rank.cast("int").alias("rank"))
