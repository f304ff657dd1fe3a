"""Stretches of a run in which fewer events arrived than its producer aimed at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_shortfalls(events: DataFrame, runs: DataFrame, length_s: int = 5) -> DataFrame:
    """Unbroken stretches of short windows for each run of ``runs`` (run_id, started_at, target_rate).

    A run's windows are the aligned ones that lie wholly between its start and its last event
    in ``events`` (run_id, arrival_ts).  A window is short if it holds fewer events than
    ``target_rate`` asks for.  Stretches are what lies between two windows that are not short,
    so windows without events need no rows of their own.
    """
    length = length_s * 1_000_000
    number = F.floor(F.unix_micros("arrival_ts") / F.lit(length))
    counts = events.groupBy("run_id", number.alias("window")).agg(F.count(F.lit(1)).alias("n"), F.max("arrival_ts").alias("latest"))
    ends = counts.groupBy("run_id").agg((F.floor(F.unix_micros(F.max("latest")) / F.lit(length))).alias("end"))
    asked = runs.where("target_rate > 0").select(
        "run_id", (F.col("target_rate") * F.lit(length_s)).alias("asked"), F.ceil(F.unix_micros("started_at") / F.lit(length)).alias("begin")
    ).join(ends, "run_id").where("begin < end")
    held = counts.join(asked, "run_id").where("window >= begin and window < end").select("run_id", "asked", "end", "window", "n")
    # The place before a run's first window bounds its first stretch.
    edges = asked.select("run_id", "asked", "end", (F.col("begin") - 1).alias("window"), F.lit(None).cast("long").alias("n"))
    full = F.col("n").isNull() | (F.col("n") >= F.col("asked"))
    in_order = Window.partitionBy("run_id").orderBy("window")
    after = held.unionByName(edges).withColumn("full", full).withColumn("after", F.max(F.when(F.col("full"), F.col("window"))).over(in_order))
    stretches = after.groupBy("run_id", "asked", "end", "after").agg(
        F.coalesce(F.sum(F.when(~F.col("full"), F.col("n"))), F.lit(0)).alias("event_count"))
    until = F.coalesce(F.lead("after").over(Window.partitionBy("run_id").orderBy("after")), F.col("end"))
    return stretches.withColumn("until", until).withColumn("windows", F.col("until") - F.col("after") - 1).where("windows > 0").select(
        "run_id", F.timestamp_micros((F.col("after") + 1) * F.lit(length)).alias("stretch_start"),
        F.timestamp_micros(F.col("until") * F.lit(length)).alias("stretch_end"), "windows", "event_count",
        (F.col("asked") * F.col("windows") - F.col("event_count")).alias("missing_events"))
