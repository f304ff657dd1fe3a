"""What event-time windows lose to late events, for several waiting times at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.events import is_purchase
from ledgerflow.session import stored

#: Length of the stretches of a run's arrival time whose clocks are followed apart.
STRETCH_US = 60_000_000


def with_clock(events: DataFrame, stretch_us: int = STRETCH_US) -> DataFrame:
    """Append ``clock_us``: the latest ``event_us`` of the run's events that arrived strictly earlier, NULL for its first.

    A run's clock is followed within stretches of its arrival time, each of which starts from
    the latest time of those before it, so a long run is spread over many tasks.
    """
    placed = stored(events.withColumn("arrival_us", F.unix_micros("arrival_ts")).withColumn(
        "stretch", F.floor(F.col("arrival_us") / F.lit(stretch_us))), "clocked_events")
    earlier = Window.partitionBy("run_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("run_id", "stretch").agg(F.max("event_us").alias("latest")).select(
        "run_id", "stretch", F.max("latest").over(earlier).alias("start_us"))
    before = Window.partitionBy("run_id", "stretch").orderBy("arrival_us").rangeBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("inside_us", F.max("event_us").over(before)).join(starts, ["run_id", "stretch"]).select(
        *events.columns, F.greatest("start_us", "inside_us").alias("clock_us"))


def loss_by_waiting_time(events: DataFrame, waits: Sequence[int], length_s: int = 5) -> DataFrame:
    """Per run and waiting time in seconds, the events and purchase volume that come after their window is given up.

    A window of event time is given up once the run's clock is the waiting time past its end.
    All waiting times are counted in one pass over the events.
    """
    length = F.lit(length_s * 1_000_000)
    ends = F.col("event_us") - F.pmod(F.col("event_us"), length) + length
    late = with_clock(events.select("run_id", "arrival_ts", "event_us", "amount", "type")).withColumn("late_us", F.col("clock_us") - ends)
    counts = [part for k, wait in enumerate(waits) for lost in [F.col("late_us") >= wait * 1_000_000] for part in (
        F.count_if(lost).alias(f"lost{k}"), F.sum(F.when(lost & is_purchase(F.col("type")), F.col("amount"))).alias(f"volume{k}"))]
    runs = late.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid_events"), *counts)
    return runs.select("run_id", "valid_events", F.inline(F.array(*[
        F.struct(F.lit(wait).cast("long").alias("waiting_seconds"), F.col(f"lost{k}").alias("lost_events"),
                 F.col(f"volume{k}").alias("lost_purchase_volume")) for k, wait in enumerate(waits)]))).select(
        "run_id", "waiting_seconds", "valid_events", "lost_events", "lost_purchase_volume")
