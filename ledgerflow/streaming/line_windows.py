"""The stream metrics job: windows over received lines, each written once, when it closes.

A run's clock is the latest arrival seen of it.  Each micro-batch adds its events to
those of open windows, moves the clocks on, writes the windows that they have passed
with their reports, and keeps the events of the others.  So a micro-batch reads open
windows only, however long a run has lasted.  An event of a window that is already
written goes to the ``late`` table.  Where files can land out of order, ``wait_seconds``
keeps windows open for that much longer by the run's clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.functions import events as ev
from ledgerflow.functions.formatting import window_report_text
from ledgerflow.operators import closed_windows
from ledgerflow.operators import windows as win
from ledgerflow.sources.tables import with_min_parallelism
from ledgerflow.streaming.commits import CommittedBatches
from ledgerflow.streaming.jobs import StreamJob
from ledgerflow.streaming.sources import landed_lines, landed_text_lines

MICROS = 1_000_000

_EVENTS = (T.StructType().add("run_id", "long").add("line_no", "long").add("arrival_ts", "timestamp").add("event_id", "long")
           .add("event_us", "long").add("amount", "double").add("type", "string").add("latency_ms", "double"))
_IDENTITY = ["run_id", "event_id", "event_us", "amount", "type"]
_SEEN = T.StructType([_EVENTS[c] for c in _IDENTITY])
#: A run's clock, the begin of its first window that isn't written, whether one is written, and whether its input has ended.
_CLOCKS = (T.StructType().add("run_id", "long").add("clock_us", "long").add("opened_us", "long").add("reported", "boolean")
           .add("ended", "boolean"))
_WINDOWS = (T.StructType().add("run_id", "long").add("window_start", "timestamp").add("window_end", "timestamp")
            .add("event_count", "long").add("throughput", "double").add("p50_ms", "double").add("p95_ms", "double")
            .add("p99_ms", "double").add("total_purchase_volume", "double").add("report", "string"))
_QUARANTINE = T.StructType([*(schemas.EVENT_LINES[c] for c in ("line_no", "run_id", "arrival_ts", "line")), T.StructField("reason", T.StringType())])


class LineWindowJob(StreamJob):
    """Window metrics of landed lines for each run, with unusable lines set aside.

    ``rule`` is ``"aligned"`` (windows aligned to the epoch on the arrival clock) or
    ``"event_closed"`` (the consumer's drifting windows, the first of which opens at the
    run's ``started_at`` in ``load_runs``, or at its first arrival).  With ``dedup``, an
    event repeated in its run counts once, at its first arrival.  With ``text``, the
    landing folder holds a folder ``run_id=N`` of plain text files for each run, and a
    line arrives when it is read.

    Outputs, all exactly once: :meth:`windows`, :meth:`late` and :meth:`quarantined`.
    :meth:`finish_input` closes the last windows; under the event-closed rule the
    consumer never reports a run's last window, so its events are left out there too.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, glob: str | None = None,
                 rule: str = "aligned", window_seconds: int = 5, load_runs: DataFrame | None = None,
                 max_files_per_trigger: int | None = None, quarantine: bool = True,
                 state_partitions: int | None = None, dedup: bool = False, windows: bool = True,
                 wait_seconds: float = 0, text: bool = False):
        super().__init__(spark, landing_dir, out_dir, glob, max_files_per_trigger, state_partitions)
        if not (windows or quarantine):
            raise ValueError("the job needs windows, quarantine or both")
        if rule not in ("aligned", "event_closed"):
            raise ValueError(f"unknown window rule {rule!r}")
        if rule == "event_closed" and load_runs is None:
            raise ValueError("the event-closed rule needs load_runs for each run's start")
        self.rule, self.window_seconds, self.load_runs = rule, window_seconds, load_runs
        self.quarantine, self.dedup, self.with_windows, self.text = quarantine, dedup, windows, text
        self.wait_us = int(wait_seconds * MICROS)
        self.batches = CommittedBatches(spark, self.out_dir)

    def _lines(self) -> DataFrame:
        self._ensure_control(schemas.EVENT_LINES)
        if self.text:
            landed = landed_text_lines(self.spark, self.landing_dir, self.max_files, by_run=True).select(
                F.lit(None).cast("long").alias("line_no"), "run_id", F.current_timestamp().alias("arrival_ts"), "line")
        else:
            landed = landed_lines(self.spark, self.landing_dir, self.glob, self.max_files)
        return landed.unionByName(landed_lines(self.spark, self.control_dir))

    def start(self) -> list[StreamingQuery]:
        writer = self._lines().writeStream.foreachBatch(self._process).option("checkpointLocation", self.checkpoint("lines"))
        return [self._trigger(writer).start()]

    def _process(self, lines: DataFrame, batch_id: int) -> None:
        last = self.batches.latest()
        if last is not None and last.batch_id >= batch_id:
            return
        attempt = self.batches.new_attempt()
        decoded = ev.with_decoded_event(with_min_parallelism(lines))
        # Only unusable lines are written as text; the others would be most of what is kept and read again.
        decoded = decoded.withColumn("line", F.when(F.col("line_status").isin(*ev.REASONS), F.col("line")))
        if self.with_windows:
            # Windows read the events several times. Files are split by size, so no task reads more of a larger micro-batch.
            decoded = ev.with_latency(self.batches.write("decoded", decoded, attempt))
        if self.quarantine:
            bad = decoded.where(F.col("line_status").isin(*ev.REASONS)).withColumnRenamed("line_status", "reason")
            self.batches.write("quarantine", bad.select(*_QUARANTINE.names), attempt)
        if self.with_windows:
            self._advance(decoded, attempt)
        self.batches.commit(batch_id, attempt)

    def _advance(self, decoded: DataFrame, attempt: str) -> None:
        """Add a micro-batch to the open windows and write those that its arrivals close."""
        before = self.batches.state("clocks", _CLOCKS)
        new = decoded.where(F.col("line_status") == ev.VALID).select(*_EVENTS.names)
        if self.dedup:
            new = self._first_arrivals(new, attempt)
        known = before.select("run_id", F.col("clock_us").alias("_clock"), F.col("opened_us").alias("_opened"), "reported", "ended")
        placed = new.join(known, "run_id", "left")
        late = F.coalesce(F.col("ended") | self._written(F.col("_clock"), F.col("_opened"), F.col("reported")), F.lit(False))
        self.batches.write("late", placed.where(late).select(*_EVENTS.names), attempt)
        pool = self.batches.state("open", _EVENTS).unionByName(placed.where(~late).select(*_EVENTS.names))

        seen = decoded.where(F.col("line_status").isin(ev.VALID, ev.END_OF_INPUT)).groupBy("run_id").agg(
            F.max(F.unix_micros("arrival_ts")).alias("clock_us"), F.min(F.unix_micros("arrival_ts")).alias("opened_us"),
            F.lit(False).alias("reported"), F.bool_or(F.col("line_status") == ev.END_OF_INPUT).alias("ended"))
        if self.load_runs is not None:
            starts = self.load_runs.select("run_id", F.unix_micros("started_at").alias("_started"))
            seen = seen.join(starts, "run_id", "left").withColumn("opened_us", F.coalesce("_started", "opened_us")).drop("_started")
        # What a run's first window opened at stays; later batches only move the clock.
        clocks = (before.withColumn("_first", F.lit(0)).unionByName(seen.withColumn("_first", F.lit(1))).groupBy("run_id")
                  .agg(F.max("clock_us").alias("clock_us"), F.min_by("opened_us", "_first").alias("opened_us"),
                       F.bool_or("reported").alias("reported"), F.bool_or("ended").alias("ended")))
        if self.rule == "aligned":
            self._close_aligned(pool, self.batches.write("clocks", clocks, attempt), attempt)
        else:
            self._close_by_event(pool, clocks, attempt)

    def _window_end(self) -> F.Column:
        return F.unix_micros(win.window_start(F.col("arrival_ts"), self.window_seconds)) + self.window_seconds * MICROS

    def _written(self, clock: F.Column, opened: F.Column, reported: F.Column) -> F.Column:
        """Whether the window of an event has been written, given its run's clock and open window."""
        if self.rule == "aligned":
            return self._window_end() <= clock - self.wait_us
        return reported & (F.unix_micros("arrival_ts") < opened)

    def _first_arrivals(self, events: DataFrame, attempt: str) -> DataFrame:
        """``events`` without those that came before, in this micro-batch or in an earlier one."""
        first = ev.with_latency(ev.first_arrivals(events)).withColumn("line_no", F.lit(None).cast("long"))
        earlier = self.batches.all("identities", _SEEN)
        same = [first[c].eqNullSafe(earlier[c]) for c in _IDENTITY]
        fresh = self.batches.write("fresh", first.join(earlier, same, "left_anti").select(*_EVENTS.names), attempt)
        self.batches.write("identities", fresh.select(*_IDENTITY), attempt)
        return fresh

    def _write_windows(self, metrics: DataFrame, attempt: str) -> DataFrame:
        report = window_report_text(F.col("throughput"), F.col("p50_ms"), F.col("p95_ms"), F.col("p99_ms"), F.col("total_purchase_volume"))
        return self.batches.write("windows", metrics.withColumn("report", report).select(*_WINDOWS.names), attempt)

    def _close_aligned(self, pool: DataFrame, clocks: DataFrame, attempt: str) -> None:
        passed = F.coalesce("ended", F.lit(False)) | (self._window_end() <= F.col("clock_us") - self.wait_us)
        judged = pool.join(clocks, "run_id").withColumn("_closed", passed)
        self._write_windows(win.arrival_window_metrics(judged.where("_closed"), ["run_id"], self.window_seconds), attempt)
        self.batches.write("open", judged.where("not _closed").select(*_EVENTS.names), attempt)

    def _close_by_event(self, pool: DataFrame, clocks: DataFrame, attempt: str) -> None:
        """Follow each run's windows through the events that its clock has left ``wait_seconds`` behind."""
        passed = F.col("ended") | (F.unix_micros("arrival_ts") <= F.col("clock_us") - self.wait_us)
        judged = self.batches.write("judged", pool.join(clocks, "run_id").select(*_EVENTS.names, "ended", passed.alias("ready")), attempt)
        starts = self.batches.write("starts", clocks, attempt)
        followed = self.batches.write("followed", closed_windows.in_closed_windows(
            judged.where("ready").drop("ready"), starts.select("run_id", F.col("opened_us").alias("started_us")), self.window_seconds), attempt)
        self._write_windows(closed_windows.window_metrics(followed, self.window_seconds), attempt)
        still_open = followed.where("closed_us is null and not ended").select(*_EVENTS.names)
        self.batches.write("open", still_open.unionByName(judged.where("not ready").select(*_EVENTS.names)), attempt)
        moved = followed.groupBy("run_id").agg(F.max("closed_us").alias("_last"))
        self.batches.write("clocks", starts.join(moved, "run_id", "left").select(
            "run_id", "clock_us", F.coalesce("_last", "opened_us").alias("opened_us"),
            (F.col("reported") | F.col("_last").isNotNull()).alias("reported"), "ended"), attempt)

    def finish_input(self) -> None:
        """Mark the end of every run seen so far and write the windows that this closes."""
        if not self.with_windows:
            return
        self.batches.latest()
        none = F.lit(None)
        running = self.batches.state("clocks", _CLOCKS).where("not ended")
        running.select(none.cast("long").alias("line_no"), "run_id", none.cast("timestamp").alias("arrival_ts"),
                       none.cast("string").alias("line")).coalesce(1).write.mode("append").parquet(self.control_dir)
        self.run_available()

    def windows(self) -> DataFrame:
        """Each closed window once, with its text report."""
        return self.batches.all("windows", _WINDOWS)

    def late(self) -> DataFrame:
        """Valid events whose window had been written when they landed."""
        return self.batches.all("late", _EVENTS)

    def quarantined(self) -> DataFrame:
        """Unusable lines with the reason."""
        return self.batches.all("quarantine", _QUARANTINE)
