"""Structured Streaming jobs over landed event lines and transaction files.

Every job owns one output folder holding its sinks, its checkpoints and a
``_control`` folder.  Jobs run with the ``availableNow`` trigger: each run
processes whatever has landed since the last run and stops, and the next
run resumes from the checkpoint, so a stop between runs loses and repeats
nothing.  File sinks and versioned tables commit each micro-batch exactly
once.

Windows that close on a clock need a signal when input ends.  Calling
``finish_input`` lands control rows in the job's own ``_control`` folder (a
second stream source unioned with the landed files): an end-of-run row per
run for the per-run window state, or a row far in the future of the event
clock for watermark-based windows.  The next run then emits the last
windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.functions import events as ev
from ledgerflow.operators import features as feat
from ledgerflow.operators import transactions as txo
from ledgerflow.operators import windows as win
from ledgerflow.plans.user_state import UserTotalsTable
from ledgerflow.sources.versioned import VersionedTable, replace_by_key
from ledgerflow.streaming.sources import landed_lines, landed_transactions

#: Event time of the control row that closes every watermark-based window.
END_OF_TIME = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


class StreamJob:
    """Common layout and run loop of a landed-files streaming job."""

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None, state_partitions: int | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.out_dir = out_dir.rstrip("/")
        self.glob = glob
        self.max_files = max_files_per_trigger
        self.state_partitions = state_partitions
        self.control_dir = f"{self.out_dir}/_control"

    def checkpoint(self, name: str) -> str:
        return f"{self.out_dir}/_checkpoints/{name}"

    def _ensure_control(self, schema) -> None:
        empty = self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        empty.coalesce(1).write.mode("append").parquet(self.control_dir)

    def start(self) -> list[StreamingQuery]:
        raise NotImplementedError

    def run_available(self) -> None:
        """Process everything landed so far, then stop; raises if a query failed.

        With ``state_partitions`` set, the queries start with that many
        shuffle (and state store) partitions.  A query copies the session
        settings when it starts and keeps its state partitioning for the life
        of its checkpoint, so the session's own setting is restored at once.
        """
        key = "spark.sql.shuffle.partitions"
        previous = self.spark.conf.get(key)
        if self.state_partitions:
            self.spark.conf.set(key, str(self.state_partitions))
        try:
            queries = self.start()
        finally:
            self.spark.conf.set(key, previous)
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()

    def _trigger(self, writer):
        return writer.trigger(availableNow=True)


class EventTimeWindowJob(StreamJob):
    """Five-second windows per run on a watermarked clock, with Spark's ``window()``.

    ``clock="event"`` windows the events' own timestamps and reports counts
    and purchase volume; ``clock="arrival"`` windows the arrival time and
    reports the full metrics (throughput and exact latency percentiles too).

    With ``watermark=None`` every window stays open and each micro-batch
    upserts the windows it touched into a versioned table, so late events
    update the window they belong to.  With a watermark delay, windows are
    emitted once to a Parquet sink when the watermark passes them, and events
    arriving after that are dropped.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, glob: str | None = None,
                 window_seconds: int = 5, watermark: str | None = None,
                 max_files_per_trigger: int | None = None, state_partitions: int | None = None,
                 clock: str = "event"):
        super().__init__(spark, landing_dir, out_dir, glob, max_files_per_trigger, state_partitions)
        if clock not in ("event", "arrival"):
            raise ValueError(f"unknown clock {clock!r}")
        if clock == "arrival" and watermark is None:
            raise ValueError("arrival-clock windows are emitted under a watermark")
        self.window_seconds = window_seconds
        self.watermark = watermark
        self.clock = clock
        self.table = VersionedTable(spark, f"{self.out_dir}/table", _EVENT_WINDOW_SCHEMA,
                                    replace_by_key(["run_id", "window_start"]))
        self.sink_path = f"{self.out_dir}/windows"

    def start(self) -> list[StreamingQuery]:
        self._ensure_control(schemas.EVENT_LINES)
        lines = landed_lines(self.spark, self.landing_dir, self.glob, self.max_files).unionByName(
            landed_lines(self.spark, self.control_dir))
        decoded = ev.with_decoded_event(lines)
        status = F.col("line_status")
        clock = F.col("arrival_ts") if self.clock == "arrival" else F.timestamp_micros("event_us")
        timed = (decoded.where(status.isin(ev.VALID, ev.END_OF_INPUT))
                 .withColumn("event_ts", F.when(status == ev.END_OF_INPUT, F.lit(END_OF_TIME)).otherwise(clock)))
        if self.watermark is not None:
            timed = timed.withWatermark("event_ts", self.watermark)
        # Drop the end-of-input rows with a predicate on the event-time column:
        # Spark keeps such a filter above the watermark, so those rows still
        # advance it (a filter on any other column would be pushed below).
        events = timed.where(F.col("event_ts") < F.lit(END_OF_TIME))
        window = F.window("event_ts", f"{self.window_seconds} seconds").alias("w")
        if self.clock == "arrival":
            grouped = (ev.with_latency(events).groupBy("run_id", window).agg(*win.metric_aggregates())
                       .select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                               "event_count", "total_purchase_volume", "_latencies"))
            metrics = win.finish_metrics(grouped, self.window_seconds)
            agg = metrics.select("run_id", "window_start", "window_end", "event_count", "throughput",
                                 "p50_ms", "p95_ms", "p99_ms", "total_purchase_volume")
        else:
            agg = (events.groupBy("run_id", window)
                   .agg(F.count(F.lit(1)).alias("event_count"),
                        F.sum(F.when(ev.is_purchase(F.col("type")), F.col("amount"))).alias("total_purchase_volume"))
                   .select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "event_count", "total_purchase_volume"))
        if self.watermark is None:
            writer = (agg.writeStream.outputMode("update")
                      .foreachBatch(lambda df, batch_id: self.table.upsert_batch(df, batch_id))
                      .option("checkpointLocation", self.checkpoint("windows")))
            return [self._trigger(writer).start()]
        writer = (agg.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", self.checkpoint("windows")))
        return [self._trigger(writer).start(self.sink_path)]

    def finish_input(self) -> None:
        """Advance the event clock past every window so the last ones are emitted."""
        marker = self.spark.createDataFrame([(None, None, None, None)], schemas.EVENT_LINES)
        marker.write.mode("append").parquet(self.control_dir)
        self.run_available()

    def windows(self) -> DataFrame:
        if self.watermark is None:
            return self.table.read()
        return self.spark.read.parquet(self.sink_path)


_EVENT_WINDOW_SCHEMA = (schemas.T.StructType()
                        .add("run_id", schemas.T.LongType())
                        .add("window_start", schemas.T.TimestampType())
                        .add("window_end", schemas.T.TimestampType())
                        .add("event_count", schemas.T.LongType())
                        .add("total_purchase_volume", schemas.T.DoubleType()))


# ------------------------------------------------------------ transactions


def ntz_instant(ts) -> F.Column:
    """The instant of a zone-less time read as UTC, whatever the session zone."""
    return F.timestamp_micros(txo.epoch_micros_ntz(ts))


def instant_ntz(ts) -> F.Column:
    """The UTC wall-clock reading of an instant, as a zone-less time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), txo.ntz_literal(dt.datetime(1970, 1, 1)))


class UpsertAggregateJob(StreamJob):
    """A streaming aggregate over landed transactions kept current in a versioned table.

    ``build`` turns the transaction stream into an aggregate whose rows are
    identified by ``keys``; each micro-batch's updated rows replace the old
    rows of the same keys.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, build, keys: Sequence[str],
                 schema, glob: str | None = None, max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None):
        super().__init__(spark, landing_dir, out_dir, glob, max_files_per_trigger, state_partitions)
        self.build = build
        self.table = VersionedTable(spark, f"{self.out_dir}/table", schema, replace_by_key(list(keys)))

    def start(self) -> list[StreamingQuery]:
        agg = self.build(landed_transactions(self.spark, self.landing_dir, self.glob, self.max_files))
        writer = (agg.writeStream.outputMode("update")
                  .foreachBatch(lambda df, batch_id: self.table.upsert_batch(df, batch_id))
                  .option("checkpointLocation", self.checkpoint("aggregate")))
        return [self._trigger(writer).start()]

    def result(self) -> DataFrame:
        return self.table.read()


def category_summary_stream(tx: DataFrame) -> DataFrame:
    return txo.category_summary(tx)


def user_totals_stream(tx: DataFrame) -> DataFrame:
    return txo.user_totals(tx)


def hourly_windows_stream(tx: DataFrame) -> DataFrame:
    """Hourly event-time windows; no watermark, so late rows update their window."""
    return (tx.groupBy(F.window(ntz_instant(F.col("event_timestamp")), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("transaction_amount").alias("total_volume"),
                 F.max("transaction_amount").alias("max_amount"))
            .select(instant_ntz(F.col("w.start")).alias("window_start"), "txn_count", "total_volume", "max_amount"))


CATEGORY_SUMMARY_SCHEMA = (schemas.T.StructType()
                           .add("category_code", schemas.T.StringType())
                           .add("total_transactions", schemas.T.LongType())
                           .add("total_volume", schemas.T.DoubleType()))

HOURLY_WINDOW_SCHEMA = (schemas.T.StructType()
                        .add("window_start", schemas.T.TimestampNTZType())
                        .add("txn_count", schemas.T.LongType())
                        .add("total_volume", schemas.T.DoubleType())
                        .add("max_amount", schemas.T.DoubleType()))


class HourlyDropJob(StreamJob):
    """Hourly event-time windows over landed transactions, emitted once under a watermark.

    Rows whose hour has already been emitted are dropped.  Transaction times
    carry no zone, so they are read as UTC instants for the watermark and
    the window bounds are returned zone-less.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, glob: str | None = None,
                 watermark: str = "1 hour", max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None):
        super().__init__(spark, landing_dir, out_dir, glob, max_files_per_trigger, state_partitions)
        self.watermark = watermark
        self.sink_path = f"{self.out_dir}/windows"

    def start(self) -> list[StreamingQuery]:
        self._ensure_control(schemas.TRANSACTIONS)
        tx = landed_transactions(self.spark, self.landing_dir, self.glob, self.max_files).unionByName(
            landed_transactions(self.spark, self.control_dir))
        timed = tx.withColumn("ts", F.when(F.col("txn_id").isNull(), F.lit(END_OF_TIME))
                              .otherwise(ntz_instant(F.col("event_timestamp"))))
        rows = timed.withWatermark("ts", self.watermark).where(F.col("ts") < F.lit(END_OF_TIME))
        agg = (rows.groupBy(F.window("ts", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("txn_count"),
                    F.sum("transaction_amount").alias("total_volume"),
                    F.max("transaction_amount").alias("max_amount"))
               .select(instant_ntz(F.col("w.start")).alias("window_start"), "txn_count", "total_volume", "max_amount"))
        writer = (agg.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", self.checkpoint("windows")))
        return [self._trigger(writer).start(self.sink_path)]

    def finish_input(self) -> None:
        marker = self.spark.createDataFrame([tuple([None] * 6)], schemas.TRANSACTIONS)
        marker.write.mode("append").parquet(self.control_dir)
        self.run_available()

    def windows(self) -> DataFrame:
        return self.spark.read.parquet(self.sink_path)


class StreamingFeatureJob(StreamJob):
    """Each streamed transaction's cumulative user average at the time it arrives.

    Per-user totals of everything streamed before live in a versioned
    :class:`~ledgerflow.plans.user_state.UserTotalsTable`.  A micro-batch is
    staged, its rows get the user's totals from earlier batches plus the
    running totals inside the batch (peers at one time share a value, as in
    the batch job), and the batch's totals are then merged into the table.  A
    replayed batch is priced against the table version before it, so its
    features come out the same and the totals are not counted twice.  NULL
    users get no average.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None):
        super().__init__(spark, landing_dir, out_dir, glob, max_files_per_trigger)
        self.state = UserTotalsTable(spark, f"{self.out_dir}/user_totals")
        self.features_path = f"{self.out_dir}/features"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        staged_path = f"{self.out_dir}/_staged/b{batch_id:09d}"
        batch.write.mode("overwrite").parquet(staged_path)
        rows = self.spark.read.schema(schemas.TRANSACTIONS).parquet(staged_path)
        committed = self.state.batch_version(batch_id)
        prior = self.state.read(committed - 1 if committed is not None else None)
        within = feat.with_cumulative_totals(rows.where(F.col("user_id").isNotNull()))
        before = prior.select("user_id", F.col("amount_count").alias("_pc"), F.col("amount_sum").alias("_ps"))
        priced = within.join(before, "user_id", "left")
        count = F.coalesce(F.col("_pc"), F.lit(0)) + F.col("cum_count")
        total = F.coalesce(F.col("_ps"), F.lit(0.0)) + F.coalesce(F.col("cum_sum"), F.lit(0.0))
        cols = ["txn_id", "user_id", "event_timestamp", "transaction_amount"]
        known = priced.select(*cols, F.when(count > 0, total / count).alias("rolling_avg_amount"))
        unknown = rows.where(F.col("user_id").isNull()).select(*cols, F.lit(None).cast("double").alias("rolling_avg_amount"))
        out = feat.with_deviation(known.unionByName(unknown))
        out.write.mode("overwrite").parquet(f"{self.features_path}/batch_id={batch_id}")
        if committed is None:
            self.state.apply_batch(rows, batch_id)

    def start(self) -> list[StreamingQuery]:
        tx = landed_transactions(self.spark, self.landing_dir, self.glob, self.max_files)
        writer = (tx.writeStream.foreachBatch(self._batch)
                  .option("checkpointLocation", self.checkpoint("features")))
        return [self._trigger(writer).start()]

    def features(self) -> DataFrame:
        return self.spark.read.parquet(self.features_path)


def publish_ndjson_stream(events: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream of decoded events as newline-delimited JSON text files.

    ``events`` carries ``event_id``, ``event_us``, ``amount`` and ``type``;
    each micro-batch appends UTF-8 text files with one JSON object per line,
    committed once through the file sink's log.
    """
    lines = events.select(ev.event_json(F.col("event_id"), F.col("event_us"), F.col("amount"),
                                        F.col("type")).alias("value"))
    return (lines.writeStream.format("text").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(folder))
