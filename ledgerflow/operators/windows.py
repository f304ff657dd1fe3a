"""Per-window stream metrics: throughput, exact latency percentiles, purchase volume.

Windows are tumbling and aligned to the epoch on the arrival clock:
``[start, start + length)``.  Every valid event counts, refunds and views
included; only the purchase volume is restricted to type exactly
``purchase``, and that predicate sits inside the sum, never ahead of the
aggregate.  The throughput divides by the nominal window length.

A window of one connection is bounded by its length times the ingest rate,
so its latencies are kept as a list and sorted per window; the same
aggregate runs unchanged inside a streaming aggregation.  Metrics over
groups that grow with the data (a whole run, an hour of all runs) use
:func:`ledgerflow.operators.percentiles.exact_percentiles` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.events import is_purchase
from ledgerflow.operators.percentiles import DEFAULT_NAMES, DEFAULT_PERCENTILES

WINDOW_SECONDS = 5
MICROS = 1_000_000


def window_start(arrival: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned window holding ``arrival``."""
    us = F.unix_micros(arrival)
    length = F.lit(seconds * MICROS)
    return F.timestamp_micros(us - F.pmod(us, length))


def interpolate_sorted(sorted_values: Column, p: float) -> Column:
    """Linear-interpolated p-percentile of an ascending array: position ``h = (n-1) p``."""
    n = F.size(sorted_values)
    h = (n - F.lit(1)).cast("double") * F.lit(float(p))
    lo = F.floor(h).cast("int")
    hi = F.least(lo + F.lit(1), n - F.lit(1))
    frac = h - lo.cast("double")
    x_lo = F.element_at(sorted_values, lo + F.lit(1))
    x_hi = F.element_at(sorted_values, hi + F.lit(1))
    return F.when(n > 0, F.when(frac == 0, x_lo).otherwise(x_lo + frac * (x_hi - x_lo)))


def metric_aggregates(latency: str = "latency_ms", amount: str = "amount", type_: str = "type") -> list[Column]:
    """Aggregate expressions for one window: count, purchase volume, sorted latencies."""
    return [F.count(F.lit(1)).alias("event_count"),
            F.sum(F.when(is_purchase(F.col(type_)), F.col(amount))).alias("total_purchase_volume"),
            F.array_sort(F.collect_list(F.col(latency))).alias("_latencies")]


def finish_metrics(df: DataFrame, seconds: int = WINDOW_SECONDS,
                   percentiles: Sequence[float] = DEFAULT_PERCENTILES,
                   names: Sequence[str] = DEFAULT_NAMES, suffix: str = "_ms") -> DataFrame:
    """Turn :func:`metric_aggregates` output into throughput and percentile columns."""
    pct = [interpolate_sorted(F.col("_latencies"), p).alias(f"{name}{suffix}")
           for p, name in zip(percentiles, names)]
    return df.select(*[c for c in df.columns if c != "_latencies"],
                     (F.col("event_count") / F.lit(float(seconds))).alias("throughput"), *pct)


def arrival_window_metrics(events: DataFrame, keys: Sequence[str] = ("run_id",),
                           seconds: int = WINDOW_SECONDS, arrival: str = "arrival_ts") -> DataFrame:
    """Per key and arrival window: event_count, throughput, p50/p95/p99 latency, purchase volume.

    ``events`` are decoded valid events with ``latency_ms``.  Output columns:
    keys, window_start, window_end, event_count, throughput, p50_ms, p95_ms,
    p99_ms, total_purchase_volume.
    """
    keyed = events.withColumn("window_start", window_start(F.col(arrival), seconds))
    grouped = keyed.groupBy(*keys, "window_start").agg(*metric_aggregates())
    out = finish_metrics(grouped, seconds)
    return out.select(*keys, "window_start",
                      (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
                      "event_count", "throughput", "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume")


def window_counts(events: DataFrame, keys: Sequence[str] = ("run_id",), seconds: int = WINDOW_SECONDS,
                  arrival: str = "arrival_ts") -> DataFrame:
    """Events per key and arrival window, without the latency list."""
    return (events.groupBy(*keys, window_start(F.col(arrival), seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("event_count")))
