"""How far the distribution of a column moved from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.percentiles import value_bucket


def _beside_previous(rows: DataFrame, value: Column) -> DataFrame:
    """``day``, ``value``, and how often that day (``now``) and the day before (``then``) hold it."""
    counts = rows.groupBy("day", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    later = counts.select(F.date_add("day", 1).alias("day"), "value", zero.alias("now"), F.col("n").alias("then"))
    return counts.select("day", "value", F.col("n").alias("now"), zero.alias("then")).unionByName(later).groupBy("day", "value").agg(
        F.sum("now").alias("now"), F.sum("then").alias("then"))


def _share_difference(now: str, then: str) -> Column:
    return F.abs(F.col(now) / F.col("all_now") - F.col(then) / F.col("all_then"))


def _totals(beside: DataFrame) -> DataFrame:
    """Days that have a value both on the day and on the one before."""
    return beside.groupBy("day").agg(F.sum("now").alias("all_now"), F.sum("then").alias("all_then")).where("all_now > 0 and all_then > 0")


def largest_gap(rows: DataFrame, value: str) -> DataFrame:
    """``day`` and ``distance``: the largest difference between the shares at or below any value.

    A day's values are cut into ranges.  Each range is ordered apart and starts from the
    sums of those below it, so no task orders a whole day.
    """
    beside = _beside_previous(rows.where(F.col(value).isNotNull()), F.col(value)).withColumn("range", value_bucket(F.col("value")))
    ranges = beside.groupBy("day", "range").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    below = Window.partitionBy("day").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("day", "range", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("now", "then")])
    inside = Window.partitionBy("day", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = beside.select("day", "range", *[F.sum(c).over(inside).alias(c) for c in ("now", "then")]).join(starts, ["day", "range"]).select(
        "day", (F.col("now") + F.col("now_below")).alias("now"), (F.col("then") + F.col("then_below")).alias("then"))
    return running.join(_totals(ranges), "day").groupBy("day").agg(F.max(_share_difference("now", "then")).alias("distance"))


def mix_change(rows: DataFrame, value: str) -> DataFrame:
    """``day`` and ``distance``: half the sum of all differences between the shares of values; NULL is a value."""
    beside = _beside_previous(rows, F.col(value))
    return beside.join(_totals(beside), "day").groupBy("day").agg((F.sum(_share_difference("now", "then")) / 2).alias("distance"))
