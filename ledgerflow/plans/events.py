"""Batch queries over received event lines and load runs.

A *valid event* is a received line that decodes as described in
:mod:`ledgerflow.functions.events`; repeated rows count each time unless a
query says otherwise.  Latency is ``arrival - round(timestamp * 10^6)`` in
milliseconds and windows are epoch-aligned on the arrival clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import events as ev
from ledgerflow.functions.formatting import window_report_text
from ledgerflow.operators import backlog, closed_windows, lateness, shortfalls
from ledgerflow.operators import windows as win
from ledgerflow.operators.keys import join_null_safe
from ledgerflow.operators.percentiles import approx_percentiles, exact_percentiles
from ledgerflow.session import new_work_path, stored
from ledgerflow.sources import read_event_lines, read_load_runs

#: A latency above one window length marks an event as late.
LATE_THRESHOLD_MS = 5000.0


def decoded_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.with_decoded_event(read_event_lines(spark, base_dir))


def valid_events_with_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.with_latency(ev.valid_events(read_event_lines(spark, base_dir)))


def staged_events(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Valid events with latency, decoded once and written to the shared folder.

    Queries that aggregate the events along several branches (totals and
    percentiles) read this narrow table instead of decoding every line once
    per branch; the write also cuts the lineage back to the raw lines.
    """
    path = new_work_path(spark, f"{name}_events")
    (valid_events_with_latency(spark, base_dir)
     .select("line_no", "run_id", "arrival_ts", "event_id", "event_us", "amount", "type", "latency_ms")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def drop_blank_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_event_lines(spark, base_dir)
    return lines.where(~ev.is_blank(F.col("line")))


def json_decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.valid_events(read_event_lines(spark, base_dir)).select(
        "line_no", "run_id", "arrival_ts", "event_id", "event_us", "amount", "type")


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable, non-blank lines with the first rule they break, computed in batch."""
    decoded = decoded_lines(spark, base_dir)
    return (decoded.where(F.col("line_status").isin(*ev.REASONS))
            .select("line_no", "run_id", "arrival_ts", "line", F.col("line_status").alias("reason")))


def quarantine_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and reason, how many received lines were set aside, and the line numbers they span."""
    bad = decoded_lines(spark, base_dir).where(F.col("line_status").isin(*ev.REASONS))
    return (bad.groupBy("run_id", F.col("line_status").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no")))


def line_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    status = F.col("line_status")
    decoded = decoded_lines(spark, base_dir)
    return (decoded.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count(F.when(status == ev.BLANK, 1)).alias("blank_lines"),
                 F.count(F.when(status == ev.VALID, 1)).alias("valid_events"),
                 F.count(F.when((status == ev.VALID) & ev.is_purchase(F.col("type")), 1)).alias("purchases"))
            .select("run_id", "total_lines", "blank_lines",
                    (F.col("total_lines") - F.col("blank_lines") - F.col("valid_events")).alias("bad_lines"),
                    "valid_events", "purchases"))


def event_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_events_with_latency(spark, base_dir).select(
        "line_no", "run_id", "arrival_ts", "event_us", "latency_ms")


def filter_event_type(spark: SparkSession, base_dir: str, event_type: str = "purchase") -> DataFrame:
    """Valid events whose type equals ``event_type`` exactly (case-sensitive, untrimmed)."""
    events = ev.valid_events(read_event_lines(spark, base_dir))
    return (events.where(F.col("type") == F.lit(event_type))
            .select("line_no", "run_id", "arrival_ts", "event_id", "event_us", "amount", "type"))


def json_encode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event encoded as a one-line JSON object, beside its line number and run."""
    events = ev.valid_events(read_event_lines(spark, base_dir))
    return events.select("line_no", "run_id",
                         ev.event_json(F.col("event_id"), F.col("event_us"), F.col("amount"), F.col("type")).alias("line"))


def ndjson_event_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish valid events as newline-delimited JSON text files; returns the published lines.

    The files hold one JSON object per line (``event_id``, ``timestamp`` in
    epoch seconds to the microsecond, ``amount``, ``type``) and can be read
    by the stream job as landed line files.  The returned rows pair each
    published line with the received line it came from.
    """
    events = ev.valid_events(read_event_lines(spark, base_dir))
    out = events.select("line_no", "run_id",
                        ev.event_json(F.col("event_id"), F.col("event_us"), F.col("amount"), F.col("type")).alias("line"))
    path = new_work_path(spark, "ndjson_event_export")
    export_ndjson(out, f"{path}/index", f"{path}/lines")
    return spark.read.parquet(f"{path}/index")


def export_ndjson(published: DataFrame, index_path: str, lines_path: str) -> None:
    """Write the published lines as UTF-8 text files, and the line index beside them."""
    published.write.mode("overwrite").parquet(index_path)
    spark = published.sparkSession
    spark.read.parquet(index_path).select("line").write.mode("overwrite").text(lines_path)


def window_metrics(spark: SparkSession, base_dir: str, seconds: int = win.WINDOW_SECONDS) -> DataFrame:
    """Five-second arrival-window metrics per run over the whole table."""
    return win.arrival_window_metrics(valid_events_with_latency(spark, base_dir), ["run_id"], seconds)


def window_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = win.window_counts(ev.valid_events(read_event_lines(spark, base_dir)))
    return counts.select("run_id", "window_start", "event_count",
                         (F.col("event_count") / F.lit(float(win.WINDOW_SECONDS))).alias("throughput"))


def window_purchase_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    events = ev.valid_events(read_event_lines(spark, base_dir))
    return (events.groupBy("run_id", win.window_start(F.col("arrival_ts")).alias("window_start"))
            .agg(F.sum(F.when(ev.is_purchase(F.col("type")), F.col("amount"))).alias("total_purchase_volume")))


def window_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_metrics(spark, base_dir).select("run_id", "window_start", "p50_ms", "p95_ms", "p99_ms")


def approx_window_latency_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per run and window, latency percentiles from a bounded-memory sketch."""
    events = valid_events_with_latency(spark, base_dir).withColumn(
        "window_start", win.window_start(F.col("arrival_ts")))
    out = approx_percentiles(events, ["run_id", "window_start"], "latency_ms",
                             names=("p50_ms", "p95_ms", "p99_ms"), accuracy=accuracy, count_name="event_count")
    return out.select("run_id", "window_start", "event_count", "p50_ms", "p95_ms", "p99_ms")


def window_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text report of every five-second window, computed in batch."""
    m = window_metrics(spark, base_dir)
    return m.select("run_id", "window_start",
                    window_report_text(F.col("throughput"), F.col("p50_ms"), F.col("p95_ms"), F.col("p99_ms"),
                                       F.col("total_purchase_volume")).alias("report"))


def peak_window_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the busiest arrival window; ties go to the earliest window."""
    counts = win.window_counts(ev.valid_events(read_event_lines(spark, base_dir)))
    best = counts.groupBy("run_id").agg(
        F.max(F.struct(F.col("event_count"), (-F.unix_micros("window_start")).alias("neg_start"))).alias("_best"))
    return best.select("run_id",
                       F.timestamp_micros(-F.col("_best.neg_start")).alias("window_start"),
                       F.col("_best.event_count").alias("event_count"),
                       (F.col("_best.event_count") / F.lit(float(win.WINDOW_SECONDS))).alias("throughput"))


def hourly_event_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hour arrival windows over all runs together.

    An hour of all runs grows with the data, so its percentiles come from the
    distributed exact selection rather than a per-group list.
    """
    events = staged_events(spark, base_dir, "hourly_event_metrics").withColumn(
        "window_start", win.window_start(F.col("arrival_ts"), 3600))
    totals = events.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(F.when(ev.is_purchase(F.col("type")), F.col("amount"))).alias("total_purchase_volume"))
    pct = exact_percentiles(events, ["window_start"], "latency_ms", names=("p50_ms", "p95_ms", "p99_ms"))
    return (totals.join(pct, "window_start", "left")
            .select("window_start", "event_count", (F.col("event_count") / F.lit(3600.0)).alias("throughput"),
                    "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume"))


def per_second_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = decoded_lines(spark, base_dir)
    return (decoded.groupBy("run_id", F.date_trunc("second", "arrival_ts").alias("arrival_second"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("line_status") == ev.VALID, 1)).alias("valid_events")))


def purchase_volume_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    events = ev.valid_events(read_event_lines(spark, base_dir))
    buy = ev.is_purchase(F.col("type"))
    return events.groupBy("run_id").agg(F.count(F.when(buy, 1)).alias("purchases"),
                                        F.sum(F.when(buy, F.col("amount"))).alias("total_purchase_volume"))


def clock_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    events = valid_events_with_latency(spark, base_dir)
    lat = F.col("latency_ms")
    return events.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid_events"),
                                        F.count(F.when(lat < 0, 1)).alias("negative_events"),
                                        F.min(lat).alias("min_latency_ms"),
                                        F.max(lat).alias("max_latency_ms"))


def late_event_report(spark: SparkSession, base_dir: str, threshold_ms: float = LATE_THRESHOLD_MS) -> DataFrame:
    events = valid_events_with_latency(spark, base_dir)
    return (events.where(F.col("latency_ms") > F.lit(float(threshold_ms)))
            .select("line_no", "run_id", "arrival_ts", "event_us", "latency_ms"))


def replayed_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: valid rows, distinct lines, distinct events, landing repeats and replays.

    An event's identity is (event_id, timestamp, amount, type) with NULL equal
    to NULL, so it is counted as a distinct struct.
    """
    events = ev.valid_events(read_event_lines(spark, base_dir))
    identity = F.struct("event_id", "event_us", "amount", "type")
    counts = events.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid_rows"),
                                          F.count_distinct("line_no").alias("distinct_lines"),
                                          F.count_distinct(identity).alias("distinct_events"))
    return counts.select("run_id", "valid_rows", "distinct_lines", "distinct_events",
                         (F.col("valid_rows") - F.col("distinct_lines")).alias("landing_repeats"),
                         (F.col("distinct_lines") - F.col("distinct_events")).alias("replays"))


def dedup_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window metrics with each repeated event counted once, at its first arrival."""
    events = ev.with_latency(ev.first_arrivals(ev.valid_events(read_event_lines(spark, base_dir))))
    m = win.arrival_window_metrics(events, ["run_id"])
    return m.select("run_id", "window_start", "event_count", "throughput", "p50_ms", "p95_ms", "p99_ms",
                    "total_purchase_volume")


def latency_percentiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    events = staged_events(spark, base_dir, "latency_percentiles_by_type")
    return exact_percentiles(events, ["run_id", "type"], "latency_ms", names=("p50_ms", "p95_ms", "p99_ms"),
                             count_name="event_count").select(
        "run_id", "type", "event_count", "p50_ms", "p95_ms", "p99_ms")


def load_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load run: target, status, events received, achieved rate and latency percentiles."""
    runs = read_load_runs(spark, base_dir).select("run_id", "target_rate", "status")
    events = staged_events(spark, base_dir, "load_test_report")
    totals = events.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid_events"),
                                          F.min("arrival_ts").alias("first_arrival"),
                                          F.max("arrival_ts").alias("last_arrival"))
    pct = exact_percentiles(events, ["run_id"], "latency_ms", names=("p50_ms", "p95_ms", "p99_ms"))
    out = join_null_safe(join_null_safe(runs, totals, ["run_id"], "left"), pct, ["run_id"], "left")
    span = (F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / F.lit(1e6)
    return out.select("run_id", "target_rate", "status",
                      F.coalesce(F.col("valid_events"), F.lit(0)).alias("valid_events"),
                      "first_arrival", "last_arrival",
                      F.when(span > 0, F.col("valid_events") / span).alias("achieved_rate"),
                      "p50_ms", "p95_ms", "p99_ms")


def load_level_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target rate: runs, crashes, latency percentiles and the peak five-second throughput."""
    runs = read_load_runs(spark, base_dir).select("run_id", "target_rate", "status")
    levels = runs.groupBy("target_rate").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == F.lit("crashed"), 1)).alias("crashed_runs"))
    events = staged_events(spark, base_dir, "load_level_report").join(runs.select("run_id", "target_rate"), "run_id")
    pct = exact_percentiles(events, ["target_rate"], "latency_ms", names=("p50_ms", "p95_ms", "p99_ms"),
                            count_name="valid_events")
    peaks = (win.window_counts(events, ["run_id", "target_rate"])
             .groupBy("target_rate").agg((F.max("event_count") / F.lit(float(win.WINDOW_SECONDS))).alias("peak_throughput")))
    out = join_null_safe(join_null_safe(levels, pct, ["target_rate"], "left"), peaks, ["target_rate"], "left")
    return out.select("target_rate", "runs", "crashed_runs",
                      F.coalesce(F.col("valid_events"), F.lit(0)).alias("valid_events"),
                      "p50_ms", "p95_ms", "p99_ms", "peak_throughput")


def event_closed_windows(spark: SparkSession, base_dir: str, length_s: float = 5.0) -> DataFrame:
    """The consumer's drifting windows per run, computed in batch without gathering a run in one task."""
    return closed_windows.window_metrics(_consumer_windows(spark, base_dir, length_s), length_s)


def _consumer_windows(spark: SparkSession, base_dir: str, length_s: float = 5.0) -> DataFrame:
    """Every valid event with the drifting window it is in."""
    events = staged_events(spark, base_dir, "consumer_windows")
    starts = read_load_runs(spark, base_dir).select("run_id", F.unix_micros("started_at").alias("started_us"))
    return closed_windows.in_closed_windows(events, starts, length_s)


def unreported_event_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, what the consumer received and never reported, as its last drifting window was still open at the end.

    ``status`` is as stored; ``open_since`` is when that window opened, and reported and
    unreported events add up to the run's valid events.
    """
    placed = _consumer_windows(spark, base_dir)
    unreported = F.col("closed_us").isNull()
    found = placed.groupBy("run_id").agg(
        F.max("closed_us").alias("last"), F.count_if(~unreported).alias("reported"), F.count_if(unreported).alias("unreported"),
        F.sum(F.when(unreported & ev.is_purchase(F.col("type")), F.col("amount"))).alias("volume"))
    return read_load_runs(spark, base_dir).join(found, "run_id", "left").select(
        "run_id", "status", F.coalesce(F.timestamp_micros("last"), "started_at").alias("open_since"),
        F.coalesce("reported", F.lit(0)).cast("long").alias("reported_events"),
        F.coalesce("unreported", F.lit(0)).cast("long").alias("unreported_events"), F.col("volume").alias("unreported_purchase_volume"))


def event_closed_vs_aligned_windows(spark: SparkSession, base_dir: str, length_s: int = 5) -> DataFrame:
    """Each of the consumer's drifting windows beside the aligned windows that it overlaps.

    Both kinds meet in the aligned buckets of their run that a drifting window spans, so no
    window is compared with all others.  A window that no event closes for long spans empty
    buckets too; these are bounded by the run's duration.
    """
    placed = stored(_consumer_windows(spark, base_dir, length_s), "consumer_windows")
    drifting = closed_windows.window_metrics(placed, length_s).drop("throughput")
    aligned = win.arrival_window_metrics(placed, ["run_id"], length_s)
    aligned = aligned.select("run_id", F.col("window_start").alias("aligned_start"), F.col("event_count").alias("aligned_event_count"),
                             *[F.col(c).alias(f"aligned_{c}") for c in ("p50_ms", "p95_ms", "p99_ms", "total_purchase_volume")])
    length = F.make_dt_interval(secs=F.lit(length_s))
    spanned = F.sequence(win.window_start(F.col("window_start"), length_s), win.window_start(F.col("window_end"), length_s), length)
    pairs = drifting.withColumn("aligned_start", F.explode(spanned)).join(aligned, ["run_id", "aligned_start"])
    shared = placed.where("closed_us is not null").groupBy(
        "run_id", F.timestamp_micros("opened_us").alias("window_start"), win.window_start(F.col("arrival_ts"), length_s).alias("aligned_start")).agg(
        F.count(F.lit(1)).alias("shared_events"))
    both = [c for name in ("p50_ms", "p95_ms", "p99_ms", "total_purchase_volume") for c in (name, f"aligned_{name}")]
    return pairs.join(shared, ["run_id", "window_start", "aligned_start"], "left").select(
        "run_id", "window_start", "window_end", "aligned_start", "event_count", "aligned_event_count",
        F.coalesce("shared_events", F.lit(0)).cast("long").alias("shared_events"), *both)


def peak_backlog_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the most events that were created but not yet received at one instant, and when that first was."""
    return backlog.peak_backlog(valid_events_with_latency(spark, base_dir))


def late_loss_by_waiting_time(spark: SparkSession, base_dir: str, waits: tuple[int, ...] = (0, 1, 5, 10, 30, 60, 120)) -> DataFrame:
    """Per run and waiting time, what event-time windows would lose, to choose how long a stream waits for late events."""
    return lateness.loss_by_waiting_time(ev.valid_events(read_event_lines(spark, base_dir)), waits)


def target_rate_shortfalls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches in which a run received fewer events than its target rate, to see when the stream stopped keeping up."""
    return shortfalls.rate_shortfalls(ev.valid_events(read_event_lines(spark, base_dir)), read_load_runs(spark, base_dir))
