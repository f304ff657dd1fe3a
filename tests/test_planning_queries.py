"""Late losses, rate shortfalls, training rows and forecasts against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics

import pytest

from ledgerflow.operators.forecast import forecast_spending
from ledgerflow.plans import events, transactions
from ledgerflow.sources import read_load_runs, read_transactions
from tests.tables import event_line, load_run, transaction, write_table
from tests.test_plain_versions import same

DAY = 86_400
LENGTH = 5_000_000


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory) -> str:
    """Made up for the test: ties, gaps, a run that starts inside a window, and transactions at midnight."""
    folder = str(tmp_path_factory.mktemp("planning"))
    lines = [event_line(k, 1 + k % 2, k * 1.3 + (40 if k > 30 else 0), (k * 37 % 13) * 4000 - 300, 5.0 + k, ["purchase", "view"][k % 3 == 0])
             for k in range(80)]
    # Two lines that arrive at one instant don't move each other's clock; the last run has one event only.
    lines += [event_line(90, 3, 70.0, 1, 1.0, "purchase"), event_line(91, 3, 70.0, 60_000, 2.0, "purchase"), event_line(92, 4, 3.0, 0, 1.0, "view")]
    write_table(spark, folder, "event_lines", [*lines, lines[7]])
    write_table(spark, folder, "load_runs", [load_run(1, 1, 2.0), load_run(2, 100, 10.0), load_run(3, 1, 0.0), load_run(4, 1, 0.0), load_run(5, 1, 0.0)])
    rows = [(1, 0, 10.0), (1, 7 * DAY, 5.0), (1, 8 * DAY, -3.0), (1, 14 * DAY - 1, 2.5), (2, 21 * DAY, None), (2, 22 * DAY + 5, 4.0), (None, 3, 1.0),
            (3, 7 * DAY - 1, None), (4, 30 * DAY, 9.0)]
    made = [transaction(k, user, second, amount, "A") for k, (user, second, amount) in enumerate(rows)]
    write_table(spark, folder, "transactions", [*made, made[1]])
    return folder


@pytest.fixture(params=["made up", "odd"])
def folder(request, made_up, odd_dir) -> str:
    return made_up if request.param == "made up" else odd_dir


def micros(at: dt.datetime) -> int:
    return (at.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def received(spark, folder) -> dict[int, list]:
    """Per run its valid events in order of arrival, with the arrival in microseconds."""
    runs = {}
    for r in events.json_decode_events(spark, folder).selectExpr("*", "unix_micros(arrival_ts) as at").collect():
        runs.setdefault(r.run_id, []).append(r)
    return {run: sorted(held, key=lambda r: r.at) for run, held in runs.items()}


def test_late_loss(spark, folder):
    expected = []
    for run, held in received(spark, folder).items():
        clocks, latest, pending = [], None, []
        for k, r in enumerate(held):
            if k and held[k - 1].at < r.at:
                latest = max([*pending, *([] if latest is None else [latest])])
                pending = []
            clocks.append(latest)
            pending.append(r.event_us)
        for wait in (0, 1, 5, 10, 30, 60, 120):
            lost = [r for r, clock in zip(held, clocks) if clock is not None and (r.event_us // LENGTH + 1) * LENGTH <= clock - wait * 1_000_000]
            bought = [r.amount for r in lost if r.type == "purchase"]
            expected.append((run, wait, len(held), len(lost), math.fsum(bought) if bought else None))
    assert any(row[3] for row in expected)
    assert same(events.late_loss_by_waiting_time(spark, folder).collect(), expected)


def test_rate_shortfalls(spark, folder):
    held, expected = received(spark, folder), []
    for run in read_load_runs(spark, folder).selectExpr("*", "unix_micros(started_at) as began").collect():
        arrivals = [r.at for r in held.get(run.run_id, [])]
        short, counts = [], {}
        for at in arrivals:
            counts[at // LENGTH] = counts.get(at // LENGTH, 0) + 1
        for window in range(-(-run.began // LENGTH), max(arrivals, default=0) // LENGTH):
            n = counts.get(window, 0)
            if n < 5 * run.target_rate:
                if short and short[-1][1] == window:
                    short[-1][1:] = [window + 1, short[-1][2] + n]
                else:
                    short.append([window, window + 1, n])
        expected += [(run.run_id, a * LENGTH, b * LENGTH, b - a, n, 5 * run.target_rate * (b - a) - n) for a, b, n in short]
    found = events.target_rate_shortfalls(spark, folder).selectExpr(
        "run_id", "unix_micros(stretch_start)", "unix_micros(stretch_end)", "windows", "event_count", "missing_events")
    assert expected and same(found.collect(), expected)


def test_labelled_user_features(spark, folder):
    users, expected = {}, []
    for r in {r.txn_id: r for r in read_transactions(spark, folder).collect()}.values():
        if r.user_id is not None:
            users.setdefault(r.user_id, []).append((r.event_timestamp, r.transaction_amount))
    week = dt.timedelta(days=7)
    for user, rows in users.items():
        for day in [*range(8, 16), 22, 23, 24]:
            t = dt.datetime(2024, 1, day)
            before = [(at, x) for at, x in rows if at < t]
            if before:
                amounts = [x for _, x in before if x is not None]
                expected.append((user, t.date(), sum(at >= t - week for at, _ in before), math.fsum(x or 0 for at, x in before if at >= t - week),
                                 math.fsum(amounts) / len(amounts) if amounts else None, (t - max(at for at, _ in before)).days,
                                 math.fsum(x or 0 for at, x in rows if t <= at < t + week), "train" if day < 16 else "test"))
    assert same(transactions.labelled_user_features(spark, folder).collect(), expected)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    """Made up for the test: six files, each with rows older than those of the files before it, ties and NULLs."""
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [transaction(k, [1, 1, 2, None][k % 4], (k * 37 % 50) * 7000 + (k % 6) * 20_000, None if k % 11 == 0 else k * 1.37,
                        "A", f"data_part_{[0, 1, 2, 5, 9, 10][k % 6]}.parquet") for k in range(150)]
    # The second user of these is served nothing before the later file lands.
    rows += [transaction(200, 7, 50, None, "A", "data_part_1.parquet"), transaction(201, 7, 50, 3.0, "A", "data_part_2.parquet"),
             transaction(202, 1, 0, 1e6, "A", "unnumbered.parquet")]
    write_table(spark, folder, "transactions", [*rows, rows[3]])
    return folder


@pytest.mark.parametrize("table", ["landed", "odd_dir"])
def test_training_serving_skew(spark, request, table):
    folder, files, users = request.getfixturevalue(table), {}, {}
    for r in read_transactions(spark, folder).collect():
        number = re.search(r"_(\d+)\.parquet$", r.source_file)
        if number:
            users.setdefault(r.user_id, []).append((int(number[1]), r.event_timestamp, r.transaction_amount))
    for rows in users.values():
        for number, at, _ in rows:
            seen = [(k, x) for k, t, x in rows if t <= at and x is not None]
            served = [x for k, x in seen if k <= number]
            stale = len(served) < len(seen)
            gap = abs(math.fsum(x for _, x in seen) / len(seen) - math.fsum(served) / len(served)) if stale and served else None
            files.setdefault(number, []).append((stale, gap))
    expected = []
    for number, rows in files.items():
        gaps = [gap for _, gap in rows if gap is not None]
        expected.append((number, len(rows), sum(stale for stale, _ in rows), math.fsum(gaps) / len(gaps) if gaps else None, max(gaps, default=None)))
    assert any(row[2] for row in expected)
    assert same(transactions.training_serving_skew(spark, folder).collect(), expected)


def test_forecast_beats_last_week(spark, mid_dir):
    rows = transactions.weekly_spend_forecast(spark, mid_dir).collect()
    assert all(r.predicted_next_7d is not None for r in rows)
    assert (statistics.median(abs(r.predicted_next_7d - r.spent_next_7d) for r in rows)
            < statistics.median(abs(r.spent_last_7d - r.spent_next_7d) for r in rows))


def test_forecast_knows_nothing_later(spark, made_up):
    tx, day = read_transactions(spark, made_up), dt.date(2024, 1, 24)
    whole, cut = (sorted((r.user_id, r.predicted_next) for r in forecast_spending(rows, day).collect())
                  for rows in (tx, tx.where("event_timestamp < '2024-01-24'")))
    assert [u for u, _ in whole] == [u for u, _ in cut]
    assert [x for _, x in whole] == pytest.approx([x for _, x in cut])


def test_forecast_without_history(spark, made_up):
    rows = forecast_spending(read_transactions(spark, made_up).where("user_id = 4"), dt.date(2024, 2, 1)).collect()
    assert [(r.user_id, r.spent, r.predicted_next) for r in rows] == [(4, 9.0, 9.0)]
