"""The largest number of events under way at once, by a sweep over their begins and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Length of the stretches of a run's time that are swept apart.
STRETCH_US = 60_000_000


def peak_backlog(events: DataFrame, stretch_us: int = STRETCH_US) -> DataFrame:
    """``run_id``, ``peak_backlog`` and ``peak_at`` for each run of ``events`` (run_id, event_us, arrival_ts).

    An event is under way from its creation until just before its arrival, and never if it
    arrives no later than it was created.  Each event adds one where it begins and takes one
    where it ends.  A stretch of a run is known by its sum and its largest running sum;
    sums of the stretches before it tell how many events it begins with, so a long run is
    swept in many tasks.
    """
    at = events.select("run_id", "event_us", F.unix_micros("arrival_ts").alias("arrival_us"))
    runs = at.groupBy("run_id").agg(F.count(F.lit(1)).alias("events"))
    ends = at.where("arrival_us > event_us").select("run_id", F.inline(F.array(
        F.struct(F.col("event_us").alias("at"), F.lit(1).alias("step")), F.struct(F.col("arrival_us").alias("at"), F.lit(-1).alias("step")))))
    # What begins and ends at one instant is a single step, so those events don't overlap.
    steps = ends.groupBy("run_id", "at").agg(F.sum("step").alias("step")).withColumn("stretch", F.floor(F.col("at") / F.lit(stretch_us)))
    inside = Window.partitionBy("run_id", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.struct(F.col("level"), (-F.col("at")).alias("before"))
    stretches = stored(steps.withColumn("level", F.sum("step").over(inside)).groupBy("run_id", "stretch").agg(
        F.sum("step").alias("change"), F.max(level).alias("top")), "backlog")
    earlier = Window.partitionBy("run_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = stretches.select("run_id", F.struct((begun + F.col("top.level")).alias("level"), F.col("top.before").alias("before")).alias("top")).groupBy(
        "run_id").agg(F.max("top").alias("top"))
    found = F.col("top.level") > 0
    return runs.join(peaks, "run_id", "left").select(
        "run_id", F.when(found, F.col("top.level")).otherwise(0).cast("long").alias("peak_backlog"),
        F.when(found, F.timestamp_micros(-F.col("top.before"))).alias("peak_at"))
