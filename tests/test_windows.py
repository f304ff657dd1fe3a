"""Window boundaries of both window rules on hand-made events, in batch and
streamed, including a stop and restart in the middle of a run."""

from __future__ import annotations

import math

import pytest

from ledgerflow.plans import events as evq
from ledgerflow.plans import streams
from tests.tables import event_line, load_run, write_table

# (arrival s, latency ms, amount, type), one run of events made up for the test.
EVENTS = [(1.0, 10, 100, "purchase"), (2.0, 20, 50, "refund"), (4.0, 30, 25.5, "purchase"),
          (6.5, 40, 10, "purchase"), (9.0, 10, 5, "view"), (11.5, 30, 7, "view"),
          (21.0, 50, 40, "purchase"), (22.0, 20, 9, "purchase")]

# window start s -> (count, throughput, p50, p95, p99, purchase volume)
ALIGNED = {0: (3, 0.6, 20, 29, 29.8, 125.5), 5: (2, 0.4, 25, 38.5, 39.7, 10.0),
           10: (1, 0.2, 30, 30, 30, None), 20: (2, 0.4, 35, 48.5, 49.7, 49.0)}
# window start s -> (end s, count, throughput, p50, p95, p99, purchase volume)
EVENT_CLOSED = {1.0: (6.5, 4, 0.8, 25, 38.5, 39.7, 135.5), 6.5: (11.5, 2, 0.4, 20, 29, 29.8, None),
                11.5: (21.0, 1, 0.2, 50, 50, 50, 40.0)}

RUN = 7


def _lines(events, first_line=1):
    return [event_line(first_line + i, RUN, a, lat, amt, t) for i, (a, lat, amt, t) in enumerate(events)]


def _seconds(ts):
    from tests.tables import BASE_UTC
    return (ts.replace(tzinfo=BASE_UTC.tzinfo) - BASE_UTC).total_seconds() if ts.tzinfo is None else \
        (ts - BASE_UTC).total_seconds()


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _check_aligned(rows, expected):
    got = {_seconds(r["window_start"]): r for r in rows}
    assert sorted(got) == sorted(expected)
    for start, (n, thr, p50, p95, p99, vol) in expected.items():
        r = got[start]
        assert r["event_count"] == n and _close(r["throughput"], thr)
        assert _close(r["p50_ms"], p50) and _close(r["p95_ms"], p95) and _close(r["p99_ms"], p99)
        assert _close(r["total_purchase_volume"], vol)


@pytest.fixture(scope="module")
def events_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("events"))
    write_table(spark, folder, "event_lines", _lines(EVENTS))
    write_table(spark, folder, "load_runs", [load_run(RUN, 100, 1.0)])
    return folder


def test_aligned_windows_in_batch(spark, events_dir):
    _check_aligned(evq.window_metrics(spark, events_dir).collect(), ALIGNED)


def test_aligned_windows_streamed_hold_back_then_drain(spark, events_dir, scratch):
    from ledgerflow.streaming.sources import table_location

    folder, glob = table_location(spark, events_dir, "event_lines")
    job = streams.metrics_job(spark, folder, scratch, glob=glob)
    job.run_available()
    held = {k: v for k, v in ALIGNED.items() if k != 20}
    _check_aligned(job.windows().collect(), held)
    job.finish_input()
    _check_aligned(job.windows().collect(), ALIGNED)


def test_window_report_text(spark, events_dir):
    reports = {_seconds(r["window_start"]): r["report"] for r in evq.window_reports(spark, events_dir).collect()}
    assert reports[0] == ("Throughput: 0.60 msg/s\nLatencies - p50: 20.00ms | p95: 29.00ms | p99: 29.80ms\n"
                          "State: {'total_purchase_volume': 125.5}")
    assert reports[10].endswith("State: {}")


def _check_event_closed(rows):
    got = {_seconds(r["window_start"]): r for r in rows}
    assert sorted(got) == sorted(EVENT_CLOSED)
    for start, (end, n, thr, p50, p95, p99, vol) in EVENT_CLOSED.items():
        r = got[start]
        assert _seconds(r["window_end"]) == end and r["event_count"] == n and _close(r["throughput"], thr)
        assert _close(r["p50_ms"], p50) and _close(r["p95_ms"], p95) and _close(r["p99_ms"], p99)
        assert _close(r["total_purchase_volume"], vol)


def test_event_closed_windows(spark, events_dir):
    _check_event_closed(streams.stream_event_closed_window(spark, events_dir).collect())


@pytest.mark.parametrize("rule", ["aligned", "event_closed"])
def test_restart_in_the_middle_of_a_run_matches_one_run(spark, events_dir, scratch, rule):
    landing, out = f"{scratch}/landing", f"{scratch}/job"
    first, second = _lines(EVENTS[:4]), _lines(EVENTS[4:], first_line=5)

    def job():
        if rule == "aligned":
            return streams.metrics_job(spark, landing, out, glob=None)
        return streams.event_closed_job(spark, landing, events_dir, out, glob=None)

    from ledgerflow import schemas
    spark.createDataFrame(first, schemas.EVENT_LINES).write.mode("append").parquet(landing)
    job().run_available()
    spark.createDataFrame(second, schemas.EVENT_LINES).write.mode("append").parquet(landing)
    resumed = job()
    resumed.run_available()
    resumed.finish_input()
    if rule == "aligned":
        _check_aligned(resumed.windows().collect(), ALIGNED)
    else:
        _check_event_closed(resumed.windows().collect())


def test_batch_event_closed_windows_on_hand_made_events(spark, events_dir):
    _check_event_closed(evq.event_closed_windows(spark, events_dir).collect())


@pytest.mark.parametrize("table_set", ["small", "odd"])
def test_batch_event_closed_windows_equal_the_streamed_form(spark, small_dir, odd_dir, table_set):
    from tests.conftest import assert_same_rows

    base = small_dir if table_set == "small" else odd_dir
    streamed = streams.stream_event_closed_window(spark, base).toPandas()
    assert_same_rows(evq.event_closed_windows(spark, base), streamed)


def test_streamed_reports_equal_batch_reports(spark, small_dir):
    from tests.conftest import assert_same_rows

    assert_same_rows(streams.window_report(spark, small_dir), evq.window_reports(spark, small_dir).toPandas())
