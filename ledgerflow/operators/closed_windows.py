"""The consumer's drifting windows, computed without gathering a run in one task.

The rule, per run and in arrival order (ties by line number): the first
window opens at the run's start; an event at least ``L`` seconds after the
open window's start closes it (and belongs to it); the next window opens at
that event's arrival.  The last open window is not reported.

Each boundary depends on the one before, but only through one number: with the
last boundary at ``s``, the next is the first arrival at or after ``s + L``.  What a
block of a run's time does is therefore a function: from the time that the next
boundary must reach when the block begins to the same time when it ends.  It is a
step function with steps in the block's first ``L`` seconds only.  Blocks are worked
out apart from one another, 64 functions at a time are composed into one, and the
times at which blocks are entered lead back to the boundaries in each.

Consecutive boundaries are at least ``L`` apart, so an aligned ``L``-second
bucket holds at most one; events are assigned to windows by bucket, with a
running "latest boundary" over a run's buckets (at most one row per bucket
of the run's time span).  Per-window metrics then use the bounded-window
aggregates of :mod:`ledgerflow.operators.windows`.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import windows as win
from ledgerflow.session import stored

# Shipping this module by value lets executors run its functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000
#: Windows that fit in one block of a run's time, and blocks that are composed into one.
BLOCK_WINDOWS = 120
COMPOSED_BLOCKS = 64

_STEPS = "run_id long, part long, entries array<long>, exits array<long>"


def _merged(entries: np.ndarray, exits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same step function with neighbouring equal steps as one."""
    last = np.append(exits[1:] != exits[:-1], True)
    return entries[last], exits[last]


def _block_steps(length_us: int, block_us: int):
    """The function of one block, from its distinct arrivals."""

    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        arrivals = np.sort(group.column("arrival_us").to_numpy())
        following = np.searchsorted(arrivals, arrivals + length_us)
        at = np.arange(min(len(arrivals), int(np.searchsorted(arrivals, key[1].as_py() * block_us + length_us)) + 1))
        moved = following[at]
        while (moved < len(arrivals)).any():
            at = np.where(moved < len(arrivals), moved, at)
            moved = following[at]
        entries, exits = _merged(arrivals[:len(at)], arrivals[at] + length_us)
        return pa.table({"run_id": [key[0].as_py()], "part": [key[1].as_py()], "entries": [entries], "exits": [exits]})

    return run


def _in_order(group: pa.Table) -> list[tuple[int, np.ndarray, np.ndarray]]:
    rows = group.select(["part", "entries", "exits"]).sort_by("part")
    return [(part.as_py(), entries.values.to_numpy(), exits.values.to_numpy())
            for part, entries, exits in zip(*(rows.column(c) for c in rows.column_names))]


def _composed(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """One function for consecutive parts of a run."""
    parts = _in_order(group)
    _, entries, exits = parts.pop()
    for _, before, left in reversed(parts):
        step = np.searchsorted(entries, left)
        through = np.where(step < len(entries), exits[np.minimum(step, len(entries) - 1)], left)
        # What meets no arrival in the earlier part meets the first one of the later.
        entries, exits = _merged(np.append(before, entries[0]), np.append(through, exits[0]))
    return pa.table({"run_id": [key[0].as_py()], "part": [key[1].as_py()], "entries": [entries], "exits": [exits]})


def _entered(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """The time to reach at the begin of each part, from that at the begin of the first."""
    target, parts, targets = group.column("target")[0].as_py(), [], []
    for part, entries, exits in _in_order(group):
        parts.append(part)
        targets.append(target)
        step = int(np.searchsorted(entries, target))
        target = int(exits[step]) if step < len(entries) else target
    return pa.table({"run_id": pa.array([key[0].as_py()] * len(parts), pa.int64()), "part": pa.array(parts, pa.int64()),
                     "target": pa.array(targets, pa.int64())})


def _boundaries_in_block(length_us: int):
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        arrivals, target, found = np.sort(group.column("arrival_us").to_numpy()), group.column("target")[0].as_py(), []
        at = int(np.searchsorted(arrivals, target))
        while at < len(arrivals):
            found.append(int(arrivals[at]))
            at = int(np.searchsorted(arrivals, found[-1] + length_us))
        return pa.table({"run_id": pa.array([key[0].as_py()] * len(found), pa.int64()), "boundary": pa.array(found, pa.int64())})

    return run


def boundaries(events: DataFrame, starts: DataFrame, length_s: float = 5.0, block_windows: int = BLOCK_WINDOWS,
               composed_blocks: int = COMPOSED_BLOCKS) -> DataFrame:
    """The closing arrivals of every run, as ``(run_id, boundary)`` in epoch microseconds.

    ``events`` has ``run_id`` and ``arrival_us``; ``starts`` has ``run_id`` and ``started_us``.
    """
    length_us = int(round(length_s * MICROS))
    block_us = block_windows * length_us
    first = starts.select("run_id", (F.col("started_us") + length_us).alias("target"))
    # No earlier arrival closes a window.
    arrivals = (events.select("run_id", "arrival_us").join(first, "run_id").where(F.col("arrival_us") >= F.col("target"))
                .select("run_id", F.floor(F.col("arrival_us") / F.lit(block_us)).alias("part"), "arrival_us").distinct())
    whole = F.floor(F.col("part") / F.lit(composed_blocks))
    blocks = arrivals.groupBy("run_id", "part").applyInArrow(_block_steps(length_us, block_us), _STEPS)
    groups = blocks.groupBy("run_id", whole.alias("whole")).applyInArrow(_composed, _STEPS)
    into_groups = groups.join(first, "run_id").groupBy("run_id").applyInArrow(_entered, "run_id long, part long, target long")
    into_blocks = (blocks.withColumn("whole", whole).join(into_groups.withColumnRenamed("part", "whole"), ["run_id", "whole"])
                   .groupBy("run_id", "whole").applyInArrow(_entered, "run_id long, part long, target long"))
    return arrivals.join(into_blocks, ["run_id", "part"]).groupBy("run_id", "part").applyInArrow(
        _boundaries_in_block(length_us), "run_id long, boundary long")


def in_closed_windows(events: DataFrame, starts: DataFrame, length_s: float = 5.0) -> DataFrame:
    """``events`` with the window that each is in: ``opened_us``, and ``closed_us`` unless it is still open.

    ``events`` has ``run_id``, ``arrival_ts``, ``line_no``, ``latency_ms`` and ``amount`` and is read several
    times, so it should be stored; ``starts`` has ``run_id`` and ``started_us``.
    """
    length_us = int(round(length_s * MICROS))
    ev = events.withColumn("arrival_us", F.unix_micros("arrival_ts"))
    st = starts.select("run_id", "started_us")
    bounds = stored(boundaries(ev, st, length_s), "window-boundaries")

    # The closer of a boundary is its first row in line order; a landing repeat
    # of it opens the next window.  Only rows at a boundary's arrival need a
    # position, so the ranking runs over those few rows alone.
    at_bound = ev.join(bounds.select("run_id", F.col("boundary").alias("arrival_us")), ["run_id", "arrival_us"],
                       "left_semi")
    order = Window.partitionBy("run_id", "arrival_us").orderBy("line_no", "latency_ms", "amount")
    firsts = (at_bound.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") == 1)
              .select("run_id", "arrival_us", "line_no", F.lit(True).alias("_closer")))
    keyed = ev.join(firsts, ["run_id", "arrival_us", "line_no"], "left")
    copies = Window.partitionBy("run_id", "arrival_us", "line_no").orderBy("latency_ms", "amount")
    closers = keyed.where(F.col("_closer")).withColumn("_pos", F.row_number().over(copies))
    others = keyed.where(F.col("_closer").isNull()).withColumn("_pos", F.lit(2))
    ev = closers.unionByName(others).drop("_closer")
    bucket = F.floor(F.col("arrival_us") / F.lit(length_us)).cast("bigint")
    ev = ev.withColumn("_bk", bucket)

    marks = bounds.select("run_id", F.floor(F.col("boundary") / F.lit(length_us)).cast("bigint").alias("_bk"),
                          F.col("boundary").alias("_here"))
    event_buckets = ev.select("run_id", "_bk").distinct()
    grid = event_buckets.join(marks, ["run_id", "_bk"], "full_outer")
    earlier = Window.partitionBy("run_id").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("_before", F.max("_here").over(earlier))

    placed = (ev.join(grid, ["run_id", "_bk"], "left").join(st, "run_id", "left"))
    at_mark = F.col("_here").isNotNull()
    after_mark = at_mark & ((F.col("arrival_us") > F.col("_here"))
                            | ((F.col("arrival_us") == F.col("_here")) & (F.col("_pos") > 1)))
    placed = placed.withColumn("_start", F.when(after_mark, F.col("_here"))
                               .otherwise(F.coalesce(F.col("_before"), F.col("started_us"))))

    chain = (bounds.unionByName(st.select("run_id", F.col("started_us").alias("boundary")))
             .select("run_id", F.col("boundary").alias("opened_us"),
                     F.lead("boundary").over(Window.partitionBy("run_id").orderBy("boundary")).alias("closed_us")))
    return placed.withColumnRenamed("_start", "opened_us").join(chain, ["run_id", "opened_us"], "left").select(
        *events.columns, "opened_us", "closed_us")


def window_metrics(placed: DataFrame, length_s: float = 5.0) -> DataFrame:
    """Per run and closed window of :func:`in_closed_windows`: start, end, count, throughput, exact p50/p95/p99, purchase volume."""
    grouped = placed.where(F.col("closed_us").isNotNull()).groupBy("run_id", "opened_us", "closed_us").agg(*win.metric_aggregates())
    metrics = win.finish_metrics(grouped, length_s)
    return metrics.select("run_id", F.timestamp_micros("opened_us").alias("window_start"),
                          F.timestamp_micros("closed_us").alias("window_end"), "event_count", "throughput",
                          "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume")
