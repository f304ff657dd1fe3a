"""Streaming jobs over files landed one at a time, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import features as feat
from ledgerflow.operators import transactions as txo
from ledgerflow.plans import streams
from ledgerflow.plans.user_state import TOTALS_SCHEMA
from ledgerflow.sources import read_transactions
from ledgerflow.streaming import jobs
from ledgerflow.streaming.line_windows import LineWindowJob
from tests.conftest import assert_same_rows
from tests.tables import BASE_UTC, event_line, transaction, write_table


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_event_time_windows_drop_rows_behind_the_watermark(spark, scratch):
    """Five-second event-time windows, zero delay, each step lands one file
    and restarts the job: events at 1, 2, 6 / 12 / 3 (late), 13 / 30."""
    landing = f"{scratch}/landing"
    steps = [[1, 2, 6], [12], [3, 13], [30]]
    expected_after = [{0: 2}, {0: 2, 5: 1}, {0: 2, 5: 1}, {0: 2, 5: 1, 10: 2}]
    line_no = 0
    for step, expected in zip(steps, expected_after):
        rows = []
        for second in step:
            line_no += 1
            rows.append(event_line(line_no, 1, second, 0.0, 10.0, "view"))
        _land(spark, rows, schemas.EVENT_LINES, landing)
        job = jobs.EventTimeWindowJob(spark, landing, f"{scratch}/job", watermark="0 seconds")
        job.run_available()
        got = {int((r["window_start"] - BASE_UTC.replace(tzinfo=None)).total_seconds()) if r["window_start"].tzinfo is None
               else int((r["window_start"] - BASE_UTC).total_seconds()): r["event_count"]
               for r in job.windows().collect()}
        assert got == expected


def _land_by_file(spark, tx, landing):
    files = [r[0] for r in tx.select("source_file").distinct().orderBy("source_file").collect()]
    for name in files:
        yield name, tx.where(F.col("source_file") == name)


def test_upserted_aggregates_over_files_landed_one_by_one(spark, odd_dir, scratch):
    tx = read_transactions(spark, odd_dir)
    landing = f"{scratch}/landing"
    builds = {
        "summary": (jobs.category_summary_stream, ["category_code"], jobs.CATEGORY_SUMMARY_SCHEMA,
                    txo.category_summary(tx)),
        "totals": (jobs.user_totals_stream, ["user_id"], TOTALS_SCHEMA, txo.user_totals(tx)),
        "hourly": (jobs.hourly_windows_stream, ["window_start"], jobs.HOURLY_WINDOW_SCHEMA,
                   tx.groupBy(F.date_trunc("hour", "event_timestamp").cast("timestamp_ntz").alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("transaction_amount").alias("total_volume"),
                        F.max("transaction_amount").alias("max_amount"))),
    }
    for _, part in _land_by_file(spark, tx, landing):
        part.write.mode("append").parquet(landing)
        for name, (build, keys, schema, _) in builds.items():
            jobs.UpsertAggregateJob(spark, landing, f"{scratch}/{name}", build, keys, schema).run_available()
    for name, (build, keys, schema, expected) in builds.items():
        result = jobs.UpsertAggregateJob(spark, landing, f"{scratch}/{name}", build, keys, schema).result()
        assert_same_rows(result, expected.toPandas())


def test_replayed_batch_is_not_applied_twice(spark, small_dir, scratch):
    from ledgerflow.sources.versioned import VersionedTable, replace_by_key

    tx = read_transactions(spark, small_dir)
    table = VersionedTable(spark, scratch, jobs.CATEGORY_SUMMARY_SCHEMA, replace_by_key(["category_code"]))
    update = txo.category_summary(tx)
    assert table.upsert_batch(update, 0)
    assert not table.upsert_batch(update, 0)
    assert table.current_version() == 1
    assert_same_rows(table.read(), update.toPandas())


def test_streamed_features_equal_the_batch_job_when_landed_at_once(spark, odd_dir, scratch):
    tx = read_transactions(spark, odd_dir)
    landing = f"{scratch}/landing"
    tx.write.parquet(landing)
    job = jobs.StreamingFeatureJob(spark, landing, f"{scratch}/job")
    job.run_available()
    streamed = {r["txn_id"]: r["rolling_avg_amount"] for r in job.features().collect()}
    batch = feat.cumulative_average(tx.where(F.col("user_id").isNotNull()))
    for txn_id, avg in batch.select("txn_id", "rolling_avg_amount").collect():
        got = streamed[txn_id]
        assert (got is None and avg is None) or math.isclose(got, avg, rel_tol=1e-9, abs_tol=1e-9)


def test_streamed_features_carry_state_across_files(spark, small_dir, scratch):
    tx = read_transactions(spark, small_dir)
    landing = f"{scratch}/landing"
    parts = list(_land_by_file(spark, tx, landing))
    first_name, first = parts[0]
    first.write.mode("append").parquet(landing)
    jobs.StreamingFeatureJob(spark, landing, f"{scratch}/job").run_available()
    for _, part in parts[1:]:
        part.write.mode("append").parquet(landing)
    job = jobs.StreamingFeatureJob(spark, landing, f"{scratch}/job")
    job.run_available()
    features = job.features()
    assert features.count() == tx.count()
    # a row of a later file is priced with everything streamed before it
    later = tx.where(F.col("source_file") != first_name).where(F.col("user_id").isNotNull())
    row = later.orderBy("txn_id").first()
    prior = tx.where((F.col("source_file") == first_name) & (F.col("user_id") == row["user_id"]))
    within = later.where((F.col("user_id") == row["user_id"]) & (F.col("event_timestamp") <= row["event_timestamp"]))
    amounts = [r[0] for r in prior.union(within).select("transaction_amount").collect() if r[0] is not None]
    got = features.where(F.col("txn_id") == row["txn_id"]).first()["rolling_avg_amount"]
    assert math.isclose(got, sum(amounts) / len(amounts), rel_tol=1e-9)


def test_repeats_in_a_later_micro_batch_count_once(spark, scratch):
    """A line replayed after a reconnect lands in a later file; it counts once."""
    landing = f"{scratch}/landing"
    first = [event_line(1, 9, 1.0, 10, 20.0, "purchase", event_id=11111),
             event_line(2, 9, 2.0, 10, 30.0, "view", event_id=22222)]
    replay = (3, 9, first[0][2].replace(second=3), first[0][3])
    second = [replay, event_line(4, 9, 4.0, 10, 5.0, "purchase", event_id=33333)]
    _land(spark, first, schemas.EVENT_LINES, landing)

    def job():
        return LineWindowJob(spark, landing, f"{scratch}/job", quarantine=False, dedup=True)

    job().run_available()
    _land(spark, second, schemas.EVENT_LINES, landing)
    resumed = job()
    resumed.run_available()
    resumed.finish_input()
    (row,) = resumed.windows().collect()
    assert row["event_count"] == 3
    assert row["total_purchase_volume"] == 25.0


def test_events_that_land_after_their_window_closed_are_dropped(spark, scratch):
    """The last of four landings brings an event of the first window and one of its own."""
    seconds = [1, 2, 30, 31, 60, 61, 90]
    rows = [event_line(n, 1, second, 0.0, 10.0, "view") for n, second in enumerate(seconds, start=1)]
    rows.append(event_line(8, 1, 91, 90_000.0, 10.0, "view"))
    write_table(spark, scratch, "event_lines", rows)
    windows = streams.late_event_drop_stream(spark, scratch).collect()
    assert sorted((r["window_start"].minute * 60 + r["window_start"].second, r["event_count"]) for r in windows) == [
        (0, 2), (30, 2), (60, 2), (90, 1)]


def test_transactions_of_later_files_meet_closed_hours_and_stored_totals(spark, scratch):
    hour = 3600
    rows = [transaction(1, 5, 2 * hour, 10.0, "A", "data_part_0.parquet"),
            transaction(2, 5, 9 * hour, 20.0, "A", "data_part_1.parquet"),
            transaction(3, 5, 2 * hour + 60, 60.0, "A", "data_part_3.parquet"),
            transaction(4, None, 9 * hour, 5.0, "A", "data_part_3.parquet")]
    write_table(spark, scratch, "transactions", rows)
    hours = streams.late_transaction_drop_stream(spark, scratch).collect()
    assert sorted((r["window_start"].hour, r["txn_count"]) for r in hours) == [(2, 1), (9, 2)]
    found = streams.stream_transaction_features(spark, scratch).collect()
    assert {r["txn_id"]: r["rolling_avg_amount"] for r in found} == {1: 10.0, 2: 15.0, 3: 30.0, 4: None}


# Lines of one run made up for the test: an event every three seconds.
STAMP = 1_704_067_200
RUN_LINES = [(k, 1, dt.datetime.fromtimestamp(STAMP + 3 * k, dt.timezone.utc),
              f'{{"event_id": {10000 + k}, "timestamp": {STAMP + 3 * k}, "amount": 5.0, "type": "purchase"}}') for k in range(8)]
LANDINGS = {"whole": [RUN_LINES], "ordered": [RUN_LINES[:4], RUN_LINES[4:]], "latest first": [RUN_LINES[4:], RUN_LINES[:4]],
            "shuffled": [RUN_LINES[5:], RUN_LINES[:2], RUN_LINES[2:5]]}


@pytest.mark.parametrize("rule", ["aligned", "event_closed"])
@pytest.mark.parametrize("wait_seconds", [0, 60])
def test_windows_of_lines_landed_in_any_order(spark, scratch, rule, wait_seconds):
    """With a wait as long as the disorder the windows are the same; without it, late events are set aside."""
    starts = spark.createDataFrame([(1, RUN_LINES[0][2])], "run_id long, started_at timestamp")
    found = {}
    for name, parts in LANDINGS.items():
        landing = f"{scratch}/{name}"
        job = LineWindowJob(spark, landing, f"{scratch}/{name}-job", rule=rule, load_runs=starts, quarantine=False,
                            max_files_per_trigger=1, wait_seconds=wait_seconds)
        for part in parts:
            _land(spark, part, schemas.EVENT_LINES, landing)
            job.run_available()
        job.finish_input()
        windows = sorted(map(tuple, job.windows().collect()))
        assert len({w[:2] for w in windows}) == len(windows)
        late = job.late().count()
        assert not (late and (wait_seconds or name in ("whole", "ordered")))
        if rule == "aligned":
            assert sum(w[3] for w in windows) + late == len(RUN_LINES)
        found[name] = windows
    if rule == "event_closed":
        assert [w[3] for w in found["ordered"]] == [3, 2, 2]
    assert found["whole"] == found["ordered"]
    if wait_seconds:
        assert found["whole"] == found["latest first"] == found["shuffled"]


def test_a_micro_batch_reads_open_windows_only(spark, scratch):
    landing = f"{scratch}/landing"
    job = LineWindowJob(spark, landing, f"{scratch}/job", quarantine=False)
    for part, still_open in ((RUN_LINES[:4], 1), (RUN_LINES[4:], 1)):
        _land(spark, part, schemas.EVENT_LINES, landing)
        job.run_available()
        last = job.batches.latest().attempt
        assert spark.read.parquet(f"{scratch}/job/open/attempt={last}").count() <= still_open + 1


def test_a_repeated_micro_batch_is_written_once(spark, scratch):
    lines = spark.createDataFrame(RUN_LINES, schemas.EVENT_LINES)
    job = LineWindowJob(spark, f"{scratch}/landing", f"{scratch}/job")
    attempt = job.batches.new_attempt()
    job.batches.write("windows", spark.createDataFrame([], job.windows().schema), attempt)  # a failed attempt's leftovers
    for _ in range(2):
        job._process(lines, 0)
    assert sum(r.event_count for r in job.windows().collect()) == 7
