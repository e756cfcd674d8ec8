"""Positions of rows in a sorted table, found without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwright.session import checkpointed


def with_positions(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """Number the rows from 1 by ``order`` (rows equal in it in any order).

    Each task sorts one range of rows. The ranges' sizes, one row for each task, tell where a range's numbers begin.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    rows = checkpointed(rows.withColumn("__range", F.shiftright("__at", 33)))
    sizes = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(Window.orderBy("__range")) - F.col("__size")
    starts = sizes.select("__range", before.alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(starts), "__range").select(*df.columns, place.alias(out))


def level_codes(levels: DataFrame, column: str, group: str, out: str = "code") -> DataFrame:
    """Number the distinct values of ``column`` from 1 within each ``group``, in sorted order, for any number of values."""
    placed = checkpointed(with_positions(levels, [group, column], "__position"))
    first = placed.groupBy(group).agg(F.min("__position").alias("__first"))
    return placed.join(first, group).select(*levels.columns, (F.col("__position") - F.col("__first") + 1).alias(out))
