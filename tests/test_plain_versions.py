"""Queries against plain Python versions, on tables with NULLs, ties and repeated rows."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.closed_windows import boundaries
from ledgerflow.plans import events, streams, transactions
from ledgerflow.plans.feature_job import changed_features
from ledgerflow.sources import read_load_runs, read_transactions
from tests.tables import event_line, load_run, transaction, write_table

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory) -> str:
    """Ties at one second, window ends to the second, NULLs, copies and a gap of days."""
    folder = str(tmp_path_factory.mktemp("made-up"))
    day = 86_400
    rows = [(1, 0, 10.0), (1, 0, 20.0), (1, 7 * day, 5.0), (1, 7 * day + 1, None), (1, 3 * day, 10.0), (1, 3 * day + 5, 0.1), (1, 20 * day, 1.0),
            (1, 20 * day - 1, 1e7), (None, day, 4.0), (None, 2 * day, None), (None, 3 * day, 8.0), (2, 5, None), (2, 9, None), (3, 9, 2.0), (3, 99, 2.0),
            (4, 1, 0.1), (4, 2, 0.2), (4, 3, 0.15), (4, 4, 0.15)]
    made = [transaction(k, user, second, amount, "AB"[k % 2] if k % 5 else None) for k, (user, second, amount) in enumerate(rows)]
    write_table(spark, folder, "transactions", [*made, made[1], made[4]])
    lines = [event_line(k, 1 + k % 2, k * 0.7, (k * 37 % 11) * 300 - 300, 5.0 + k, ["purchase", "view"][k % 3 == 0]) for k in range(60)]
    # The second arrives at the instant at which the third is created.
    lines += [event_line(100, 3, 1.0, -5, 1.0, "view"), event_line(101, 4, 2.0, 1000, 1.0, "view"), event_line(102, 4, 3.0, 1000, 1.0, "view")]
    write_table(spark, folder, "event_lines", [*lines, lines[7]])
    write_table(spark, folder, "load_runs", [load_run(run, 100, 0.0) for run in (1, 2, 3, 4, 5)])
    return folder


@pytest.fixture(params=["made up", "odd"])
def folder(request, made_up, odd_dir) -> str:
    return made_up if request.param == "made up" else odd_dir


def close(a, b) -> bool:
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def same(found, expected) -> bool:
    def key(row):
        return [(x is not None, round(x, 6) if isinstance(x, float) else x) for x in row]
    found, expected = sorted(map(tuple, found), key=key), sorted(expected, key=key)
    return len(found) == len(expected) and all(len(a) == len(b) and all(map(close, a, b)) for a, b in zip(found, expected))


def by_user(rows) -> dict:
    users = defaultdict(list)
    for r in rows:
        users[r.user_id].append(r)
    return {user: sorted(held, key=lambda r: r.event_timestamp) for user, held in users.items()}


def test_trailing_features(spark, folder):
    expected = []
    for held in by_user(read_transactions(spark, folder).collect()).values():
        times = [r.event_timestamp for r in held]
        for r in held:
            low, high = bisect.bisect_left(times, r.event_timestamp - WEEK), bisect.bisect_left(times, r.event_timestamp)
            amounts = [x.transaction_amount for x in held[low:high] if x.transaction_amount is not None]
            expected.append((r.txn_id, r.user_id, r.event_timestamp, r.transaction_amount, high - low, math.fsum(amounts) / len(amounts) if amounts else None,
                             int((r.event_timestamp - times[high - 1]).total_seconds() // 1) if high else None))
    assert same(transactions.trailing_user_features(spark, folder).collect(), expected)


def test_daily_drift(spark, folder):
    amounts, codes = defaultdict(Counter), defaultdict(Counter)
    for r in read_transactions(spark, folder).collect():
        codes[r.event_timestamp.date()][r.category_code] += 1
        if r.transaction_amount is not None:
            amounts[r.event_timestamp.date()][r.transaction_amount] += 1
    expected = []
    for day, now in codes.items():
        then = codes.get(day - dt.timedelta(days=1))
        a, b = amounts.get(day), amounts.get(day - dt.timedelta(days=1))
        gap = mix = None
        if then:
            mix = sum(abs(now[c] / now.total() - then[c] / then.total()) for c in {*now, *then}) / 2
        if a and b:
            x = y = gap = 0
            for v in sorted({*a, *b}):
                x, y = x + a[v], y + b[v]
                gap = max(gap, abs(x / a.total() - y / b.total()))
        expected.append((day, now.total(), gap, mix))
    assert same(transactions.daily_feature_drift(spark, folder).collect(), expected)


def test_deviation_extremes(spark, folder):
    expected = []
    for user, held in by_user(read_transactions(spark, folder).collect()).items():
        if user is None:
            continue
        times, sums, counts = [r.event_timestamp for r in held], [Fraction(0)], [0]
        for r in held:
            sums.append(sums[-1] + Fraction(repr(r.transaction_amount or 0.0)))
            counts.append(counts[-1] + (r.transaction_amount is not None))
        away = []
        for r in held:
            upto = bisect.bisect_right(times, r.event_timestamp)
            if r.transaction_amount is not None:
                mean = sums[upto] / counts[upto]
                away.append((Fraction(repr(r.transaction_amount)) - mean, r, float(mean)))
        for side, way in (("above", 1), ("below", -1)):
            ranked = sorted((-way * d, r.event_timestamp, r.txn_id, r, mean) for d, r, mean in away if way * d > 0)
            if ranked:
                *_, r, mean = ranked[0]
                expected.append((user, side, r.txn_id, r.event_timestamp, r.transaction_amount, mean, r.transaction_amount - mean))
    assert same(transactions.user_deviation_extremes(spark, folder).collect(), expected)


def valid_events(spark, folder) -> dict:
    runs = defaultdict(list)
    rows = events.valid_events_with_latency(spark, folder).withColumn("at", F.unix_micros("arrival_ts"))
    for r in rows.collect():
        runs[r.run_id].append(r)
    return {run: sorted(held, key=lambda r: (r.at, r.line_no)) for run, held in runs.items()}


def test_peak_backlog(spark, folder):
    expected = []
    for run, held in valid_events(spark, folder).items():
        steps = Counter()
        for r in held:
            if r.at > r.event_us:
                steps[r.event_us] += 1
                steps[r.at] -= 1
        level, peak, when = 0, 0, None
        for at in sorted(steps):
            level += steps[at]
            if level > peak:
                peak, when = level, at
        expected.append((run, peak, when))
    found = events.peak_backlog_per_run(spark, folder)
    assert same(found.select("run_id", "peak_backlog", F.unix_micros("peak_at")).collect(), expected)


def consumer_windows(held: list, started: int) -> list[tuple[int, int | None, list]]:
    windows, opened, inside = [], started, []
    for r in held:
        inside.append(r)
        if r.at - opened >= 5_000_000:
            windows.append((opened, r.at, inside))
            opened, inside = r.at, []
    return [*windows, (opened, None, inside)]


def volume(held: list) -> float | None:
    bought = [r.amount for r in held if r.type == "purchase"]
    return math.fsum(bought) if bought else None


def test_unreported_events_and_overlapping_windows(spark, folder):
    runs = valid_events(spark, folder)
    loss, pairs = [], []
    for run in read_load_runs(spark, folder).withColumn("started", F.unix_micros("started_at")).collect():
        held = runs.get(run.run_id, [])
        *closed, (opened, _, rest) = consumer_windows(held, run.started)
        loss.append((run.run_id, run.status, opened, len(held) - len(rest), len(rest), volume(rest)))
        aligned = defaultdict(list)
        for r in held:
            aligned[r.at // 5_000_000 * 5_000_000].append(r)
        pairs += [(run.run_id, a, b, start, len(inside), len(beside), sum(r.at // 5_000_000 * 5_000_000 == start for r in inside), volume(inside), volume(beside))
                  for a, b, inside in closed for start, beside in aligned.items() if start <= b and start + 5_000_000 > a]
    found = events.unreported_event_loss(spark, folder).withColumn("open_since", F.unix_micros("open_since"))
    assert same(found.collect(), loss)
    beside = events.event_closed_vs_aligned_windows(spark, folder)
    micros = [F.unix_micros(c) for c in ("window_start", "window_end", "aligned_start")]
    assert same(beside.select("run_id", *micros, "event_count", "aligned_event_count", "shared_events", "total_purchase_volume",
                              "aligned_total_purchase_volume").collect(), pairs)


@pytest.mark.parametrize("block_windows, composed_blocks", [(1, 2), (3, 4), (120, 64)])
def test_boundaries_in_blocks_of_any_length(spark, block_windows, composed_blocks):
    seconds = [k * k % 997 * 0.9 for k in range(600)] + [5000.0, 5004.9, 5009.8]
    arrivals = sorted({int(s * 1_000_000) for s in seconds})
    rows = spark.createDataFrame([(run, a + run) for run in (1, 2) for a in arrivals], "run_id long, arrival_us long")
    starts = spark.createDataFrame([(1, 0), (2, 40_000_000)], "run_id long, started_us long")
    expected = set()
    for run, opened in ((1, 0), (2, 40_000_000)):
        for a in arrivals:
            if a + run - opened >= 5_000_000:
                expected.add((run, a + run))
                opened = a + run
    found = boundaries(rows, starts, block_windows=block_windows, composed_blocks=composed_blocks).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_totals_of_text_files(spark, made_up, scratch):
    """The published events, read as text, give each run's totals however the files are split."""
    lines = spark.read.parquet(f"{made_up}/event_lines.parquet").select("run_id", F.col("line").alias("value"))
    bad = spark.createDataFrame([(1, "{bad"), (1, " "), (9, "[1]"), (9, "\r")], "run_id long, value string")  # made up to be unusable
    lines.unionByName(bad).repartition(3).write.partitionBy("run_id").option("lineSep", "\n").text(f"{scratch}/lines")
    expected = [(run, len(held), int(run == 1), volume(held)) for run, held in valid_events(spark, made_up).items()] + [(9, 0, 1, None)]
    for files in (None, 4):
        assert same(streams.text_run_totals(spark, f"{scratch}/lines", files).collect(), expected)


def test_drain_rate_lists_every_run(spark, made_up):
    found = {r.run_id: r for r in streams.stream_drain_rate(spark, made_up).collect()}
    assert {run: r.lines for run, r in found.items()} == {1: 30, 2: 31, 3: 1, 4: 2, 5: 0}
    assert found[5].drain_seconds is None and all(r.drain_seconds > 0 for run, r in found.items() if run != 5)


def test_a_huge_new_amount_changes_later_averages(spark, scratch):
    rows = [transaction(1, 5, 10, 1.0, "A"), transaction(2, 5, 30, 3.0, "A"), transaction(3, 5, 20, 1e19, "A", "data_part_1.parquet")]
    write_table(spark, scratch, "transactions", rows)
    new = spark.createDataFrame([("data_part_1.parquet",)], "source_file string")
    assert {r.txn_id for r in changed_features(read_transactions(spark, scratch), new).collect()} == {2, 3}
