"""Missing fares filled on a stream with the exact median of all fares seen so far.

Fares are counted by value, and the counts added up per bucket of like values. The bucket totals, a table of bounded
size, tell in which buckets the middle ranks lie; only the values of those are looked at. So a batch costs what it brings
itself, and the fills of the passengers without a fare, which it may revise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwright.operators.merge import SnapshotTable
from shipwright.operators.ordered import log_buckets
from shipwright.session import work_dir
from shipwright.sources.tables import TEST, read_stream
from shipwright.streaming.jobs import StreamPaths, counted_up, run_available


def _value_at(buckets: DataFrame, fares: DataFrame, rank: int) -> float:
    """The fare at a rank of the sorted fares."""
    upto = F.sum("n").over(Window.orderBy("bucket"))
    bucket = buckets.withColumn("upto", upto).filter(F.col("upto") >= rank).orderBy("bucket").first()
    upto = F.sum("n").over(Window.orderBy("Fare")) + (bucket["upto"] - bucket["n"])
    inside = fares.filter(F.col("bucket") == bucket["bucket"]).withColumn("upto", upto)
    return inside.filter(F.col("upto") >= rank).agg(F.min("Fare")).first()[0]


def running_median(buckets: DataFrame, fares: DataFrame) -> float | None:
    """The exact median of counted fares: the middle one, or the mean of the middle two."""
    n = buckets.agg(F.sum("n")).first()[0]
    if not n:
        return None
    low = _value_at(buckets, fares, (n + 1) // 2)
    return low if n % 2 else (low + _value_at(buckets, fares, n // 2 + 1)) / 2


def fare_fill_stream(stream: DataFrame, paths: StreamPaths) -> SnapshotTable:
    """Keep a table of every passenger's fare, in which each gap holds the median as of the last batch.

    All tables are derived from their own version before the batch, so a batch that runs again after a failure changes nothing.
    """
    table = lambda name, keys, order: SnapshotTable(stream.sparkSession, paths.table(name), keys, order)
    filled, gaps = table("filled", ["PassengerId"], ["version"]), table("gaps", ["PassengerId"], [])
    fares, buckets = table("fares", ["bucket", "Fare"], ["n"]), table("buckets", ["bucket"], ["n"])

    def fill(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = batch.select("PassengerId", F.when(~F.isnan("Fare"), F.col("Fare")).alias("Fare")).dropDuplicates(["PassengerId"])
        seen = filled.base(version, only=rows)
        fresh = (rows if seen is None else rows.join(seen, "PassengerId", "left_anti")).persist()
        counted = fresh.filter("Fare IS NOT NULL").groupBy(log_buckets(F.col("Fare")).alias("bucket"), "Fare").agg(F.count(F.lit(1)).alias("n"))
        all_fares = counted_up(fares, counted, version)
        median = running_median(counted_up(buckets, counted.groupBy("bucket").agg(F.sum("n").alias("n")), version), all_fares)
        missing = gaps.merge(fresh.filter("Fare IS NULL").select("PassengerId"), version)
        fills = missing.select("PassengerId", F.lit(median).cast("double").alias("Fare"), F.lit(True).alias("Filled"))
        known = fresh.filter("Fare IS NOT NULL").select("PassengerId", "Fare", F.lit(False).alias("Filled"))
        filled.merge(known.unionByName(fills).withColumn("version", F.lit(version)), version)
        fresh.unpersist()

    run_available(stream, paths, fill)
    return filled


def stream_fare_fill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Unlabeled passengers' fares, gaps filled with the running median while the passengers arrive."""
    paths = StreamPaths(root or work_dir(spark, "stream-fare-fill"))
    return fare_fill_stream(read_stream(spark, data_dir, TEST), paths).read().select("PassengerId", "Fare", "Filled")
