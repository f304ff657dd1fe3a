"""Streaming queries, run over a folder of landed tables.

Each function streams the landed table file of ``base_dir`` through its job
(one ``availableNow`` run, plus the end-of-input step where the job's
windows close on a clock), and returns the job's committed output.  Job
folders are created under the cluster's shared folder.

Queries whose result depends on what came before (late rows under a watermark,
averages from stored totals) land the table again in a few parts, in the order in
which it first came in, and run the job after each.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.events import is_purchase
from ledgerflow.operators.transactions import file_number
from ledgerflow.plans.user_state import TOTALS_SCHEMA
from ledgerflow.session import new_work_path
from ledgerflow.sources import read_load_runs, read_transactions
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs
from ledgerflow.streaming.line_windows import LineWindowJob
from ledgerflow.streaming.sources import in_landing_order, landed_lines, table_location

WINDOW_COLUMNS = ["run_id", "window_start", "window_end", "event_count", "throughput",
                  "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume"]


def _cores(spark: SparkSession) -> int | None:
    """State partitions for the catalogue's stream queries: one per core of the cluster
    (None keeps the session's setting where the core count is not exposed)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def _lines(spark: SparkSession, base_dir: str) -> tuple[str, str | None]:
    return table_location(spark, base_dir, "event_lines")


def _transactions(spark: SparkSession, base_dir: str) -> tuple[str, str | None]:
    return table_location(spark, base_dir, "transactions")


def _run_as_landed(rows: DataFrame, position: Column, job: jobs.StreamJob, parts: int = 4) -> None:
    """Land ``rows`` in the job's landing folder part by part, and run the job after each part."""
    for part in in_landing_order(rows, position, parts):
        part.write.mode("append").parquet(job.landing_dir)
        job.run_available()


def metrics_job(spark: SparkSession, landing_dir: str, out_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None,
                state_partitions: int | None = None) -> LineWindowJob:
    """The stream metrics job: five-second arrival windows per run, with quarantine."""
    return LineWindowJob(spark, landing_dir, out_dir, glob=glob, rule="aligned",
                              max_files_per_trigger=max_files_per_trigger,
                              state_partitions=state_partitions or _cores(spark))


def event_closed_job(spark: SparkSession, landing_dir: str, runs_dir: str, out_dir: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None,
                     state_partitions: int | None = None, wait_seconds: float = 60) -> LineWindowJob:
    """The consumer's drifting windows per run, opened at each run's start.

    Each window depends on all before it, so an event is held back until its run's clock
    is ``wait_seconds`` past it, in case an earlier one has yet to land.
    """
    return LineWindowJob(spark, landing_dir, out_dir, glob=glob, rule="event_closed", wait_seconds=wait_seconds,
                              load_runs=read_load_runs(spark, runs_dir), quarantine=False,
                              max_files_per_trigger=max_files_per_trigger,
                              state_partitions=state_partitions or _cores(spark))


def stream_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window metrics of the received lines, streamed; the last windows are drained at the end."""
    folder, glob = _lines(spark, base_dir)
    job = metrics_job(spark, folder, new_work_path(spark, "stream_metrics_job"), glob=glob)
    job.run_available()
    job.finish_input()
    return job.windows().select(*WINDOW_COLUMNS)


def bad_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable lines set aside with their reason by the stream job, as its quarantine table."""
    folder, glob = _lines(spark, base_dir)
    job = LineWindowJob(spark, folder, new_work_path(spark, "bad_line_quarantine"), glob=glob,
                             windows=False, state_partitions=_cores(spark))
    job.run_available()
    return job.quarantined()


def window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report the stream job writes for each five-second window when it closes."""
    folder, glob = _lines(spark, base_dir)
    job = LineWindowJob(spark, folder, new_work_path(spark, "window_report"), glob=glob, rule="aligned",
                             quarantine=False, state_partitions=_cores(spark))
    job.run_available()
    job.finish_input()
    return job.windows().select("run_id", "window_start", "report")


def dedup_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window metrics, streamed, with each repeated event counted once at its first arrival.

    Repeats are recognised over the whole run, whichever micro-batch they come in.
    """
    folder, glob = _lines(spark, base_dir)
    job = LineWindowJob(spark, folder, new_work_path(spark, "dedup_window_metrics"), glob=glob,
                             rule="aligned", quarantine=False, state_partitions=_cores(spark),
                             dedup=True)
    job.run_available()
    job.finish_input()
    return job.windows().select("run_id", "window_start", "event_count", "throughput",
                                "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume")


def stream_lines_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The received lines read as a stream from their landing place and written by a file sink."""
    folder, glob = _lines(spark, base_dir)
    out = new_work_path(spark, "stream_lines_source")
    query = (landed_lines(spark, folder, glob).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start(f"{out}/lines"))
    query.awaitTermination()
    return spark.read.schema(schemas.EVENT_LINES).parquet(f"{out}/lines")


def stream_tumbling_window(spark: SparkSession, base_dir: str, watermark: str = "10 seconds") -> DataFrame:
    """Five-second arrival windows per run with Spark's ``window()`` under a watermark.

    Each window is emitted once, when the watermark passes its end; the end of
    input is signalled so that the last windows are emitted too.  Across runs
    landed out of time order a global watermark drops late runs, which is
    why the stream metrics job keeps a clock per run instead.
    """
    folder, glob = _lines(spark, base_dir)
    job = jobs.EventTimeWindowJob(spark, folder, new_work_path(spark, "stream_tumbling_window"), glob=glob,
                                  watermark=watermark, clock="arrival", state_partitions=_cores(spark))
    job.run_available()
    job.finish_input()
    return job.windows()


def stream_event_closed_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consumer's own window rule per run; a run's last open window is not emitted."""
    folder, glob = _lines(spark, base_dir)
    job = event_closed_job(spark, folder, base_dir, new_work_path(spark, "stream_event_closed_window"), glob=glob)
    job.run_available()
    job.finish_input()
    return job.windows().select(*WINDOW_COLUMNS)


def event_time_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, five-second windows of the events' own time, late events included."""
    folder, glob = _lines(spark, base_dir)
    job = jobs.EventTimeWindowJob(spark, folder, new_work_path(spark, "event_time_window_metrics"),
                                  glob=glob, watermark=None, state_partitions=_cores(spark))
    job.run_available()
    return job.windows().select("run_id", "window_start", "event_count", "total_purchase_volume")


def late_event_drop_stream(spark: SparkSession, base_dir: str, watermark: str = "5 seconds") -> DataFrame:
    """Event-time windows emitted once under a watermark; events that land after their window closed are dropped."""
    work = new_work_path(spark, "late_event_drop_stream")
    job = jobs.EventTimeWindowJob(spark, f"{work}/landing", f"{work}/job", watermark=watermark,
                                  state_partitions=_cores(spark))
    _run_as_landed(read_table(spark, base_dir, "event_lines"), F.col("line_no"), job)
    job.finish_input()
    return job.windows()


def stream_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    folder, glob = _transactions(spark, base_dir)
    job = jobs.UpsertAggregateJob(spark, folder, new_work_path(spark, "stream_category_summary"),
                                  jobs.category_summary_stream, ["category_code"], jobs.CATEGORY_SUMMARY_SCHEMA,
                                  glob=glob, state_partitions=_cores(spark))
    job.run_available()
    return job.result()


def stream_user_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    folder, glob = _transactions(spark, base_dir)
    job = jobs.UpsertAggregateJob(spark, folder, new_work_path(spark, "stream_user_running_totals"),
                                  jobs.user_totals_stream, ["user_id"], TOTALS_SCHEMA, glob=glob,
                                  state_partitions=_cores(spark))
    job.run_available()
    return job.result()


def transaction_event_time_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    folder, glob = _transactions(spark, base_dir)
    job = jobs.UpsertAggregateJob(spark, folder, new_work_path(spark, "transaction_event_time_windows"),
                                  jobs.hourly_windows_stream, ["window_start"], jobs.HOURLY_WINDOW_SCHEMA,
                                  glob=glob, state_partitions=_cores(spark))
    job.run_available()
    return job.result()


def late_transaction_drop_stream(spark: SparkSession, base_dir: str, watermark: str = "1 hour") -> DataFrame:
    """Hourly windows emitted once under a watermark; rows that land after their hour closed are dropped."""
    work = new_work_path(spark, "late_transaction_drop_stream")
    job = jobs.HourlyDropJob(spark, f"{work}/landing", f"{work}/job", watermark=watermark,
                             state_partitions=_cores(spark))
    _run_as_landed(read_transactions(spark, base_dir), file_number(F.col("source_file")), job)
    job.finish_input()
    return job.windows()


def stream_transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction with its user's average over what had landed by then, earlier files through stored totals."""
    work = new_work_path(spark, "stream_transaction_features")
    job = jobs.StreamingFeatureJob(spark, f"{work}/landing", f"{work}/job")
    _run_as_landed(read_transactions(spark, base_dir), file_number(F.col("source_file")), job)
    return job.features()


def text_run_totals(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per run: valid events, unusable lines and purchase volume of raw text files, streamed through the metrics job.

    The files lie in a folder ``run_id=N`` for each run.  A line's arrival is the time it is
    read, so windows differ between executions, and their sums don't.
    """
    job = LineWindowJob(spark, landing_dir, new_work_path(spark, "text_run_totals"), text=True,
                        max_files_per_trigger=max_files_per_trigger, state_partitions=_cores(spark))
    job.run_available()
    job.finish_input()
    # Events that were read after their window closed are in no window, but in the run's totals.
    late = job.late().groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(is_purchase(F.col("type")), F.col("amount"))).alias("volume"))
    windows = job.windows().select("run_id", F.col("event_count").alias("n"), F.col("total_purchase_volume").alias("volume"))
    zero = F.lit(0).cast("long")
    counted = windows.unionByName(late).withColumn("bad", zero).unionByName(
        job.quarantined().select("run_id", zero.alias("n"), F.lit(None).cast("double").alias("volume"), F.lit(1).cast("long").alias("bad")))
    return counted.groupBy("run_id").agg(F.sum("n").alias("valid_events"), F.sum("bad").alias("bad_lines"),
                                         F.sum("volume").alias("total_purchase_volume"))


def stream_drain_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast the metrics job drains each run's lines, against the rate that its producer aimed at.

    All runs drain together, so a run's seconds are those of the micro-batches that held
    its lines: here the whole job, from its start until the last windows are written.
    """
    folder, glob = _lines(spark, base_dir)
    job = metrics_job(spark, folder, new_work_path(spark, "stream_drain_rate"), glob=glob)
    began = time.monotonic()
    job.run_available()
    job.finish_input()
    seconds = time.monotonic() - began
    lines = read_table(spark, base_dir, "event_lines").groupBy("run_id").agg(F.count(F.lit(1)).alias("lines"))
    runs = read_load_runs(spark, base_dir).select("run_id", "target_rate").join(lines, "run_id", "left")
    rate = F.col("lines") / F.col("drain_seconds")
    return runs.withColumn("drain_seconds", F.when(F.col("lines") > 0, F.lit(seconds))).select(
        "run_id", "target_rate", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "drain_seconds", rate.alias("drain_rate"),
        F.when(F.col("target_rate") != 0, rate / F.col("target_rate")).alias("rate_to_target"))
