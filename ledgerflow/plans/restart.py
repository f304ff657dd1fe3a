"""Restart scenarios for the stream jobs.

The received lines are landed in two parts split by line number (the split
falls inside a run).  The job processes the first part and stops; the second
part lands and a new job object over the same folders resumes from the
checkpoint.  The returned windows must equal those of an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import streams
from ledgerflow.session import new_work_path
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.sources import in_landing_order


def _land_in_two_parts(spark: SparkSession, sf_dir: str, landing: str):
    first, second = in_landing_order(read_table(spark, sf_dir, "event_lines"), F.col("line_no"), 2)
    first.write.mode("append").parquet(landing)
    return second


def stream_metrics_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = new_work_path(spark, "stream_metrics_restart")
    landing = f"{work}/landing"
    rest = _land_in_two_parts(spark, sf_dir, landing)
    streams.metrics_job(spark, landing, f"{work}/job", glob=None).run_available()
    rest.write.mode("append").parquet(landing)
    resumed = streams.metrics_job(spark, landing, f"{work}/job", glob=None)
    resumed.run_available()
    resumed.finish_input()
    return resumed.windows().select("run_id", "window_start", "event_count", "throughput",
                                    "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume")


def stream_event_closed_window_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = new_work_path(spark, "stream_event_closed_window_restart")
    landing = f"{work}/landing"
    rest = _land_in_two_parts(spark, sf_dir, landing)
    streams.event_closed_job(spark, landing, sf_dir, f"{work}/job", glob=None).run_available()
    rest.write.mode("append").parquet(landing)
    resumed = streams.event_closed_job(spark, landing, sf_dir, f"{work}/job", glob=None)
    resumed.run_available()
    resumed.finish_input()
    return resumed.windows().select(*streams.WINDOW_COLUMNS)
