"""Log amount, cumulative average and deviation on hand-made ties and NULLs,
and the skew-safe cumulative average against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import features as feat
from ledgerflow.operators import transactions as txo
from ledgerflow.plans import transactions as tx
from tests.tables import transaction, write_table

# (user, second, amount, category) -> (log, running average, deviation)
TIES_AND_NULLS = [
    ((1000, 0, 10.0, "A"), (2.397895, 10.0, 0.0)),
    ((1000, 1, 20.0, "B"), (3.044522, 30.0, -10.0)),
    ((1000, 1, 60.0, "C"), (4.110874, 30.0, 30.0)),
    ((1000, 2, None, "C"), (None, 30.0, None)),
    ((1000, 3, 10.0, "C"), (2.397895, 25.0, -15.0)),
    ((1001, 0, 0.0, "D"), (0.0, 0.0, 0.0)),
    ((1001, 1, -1.0, "A"), (None, -0.5, -0.5)),
    ((None, 0, 5.0, "B"), (1.791759, 5.0, 0.0)),
    ((1002, 0, None, None), (None, None, None)),
]


@pytest.fixture(scope="module")
def ties_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ties"))
    rows = [transaction(i, *row) for i, (row, _) in enumerate(TIES_AND_NULLS, start=1)]
    write_table(spark, folder, "transactions", rows)
    return folder


def _close(a, b, places=6):
    if a is None or b is None:
        return a is None and b is None
    return round(a, places) == round(b, places)


def test_features_on_ties_and_nulls(spark, ties_dir):
    out = {r["txn_id"]: r for r in tx.feature_job(spark, ties_dir).collect()}
    for txn_id, (_, (log, avg, dev)) in enumerate(TIES_AND_NULLS, start=1):
        row = out[txn_id]
        assert _close(row["log_transaction"], log), (txn_id, row)
        assert _close(row["rolling_avg_amount"], avg), (txn_id, row)
        assert _close(row["amount_diff_from_avg"], dev), (txn_id, row)


def test_summary_on_ties_and_nulls(spark, ties_dir):
    rows = tx.category_summary(spark, ties_dir).collect()
    got = sorted([(r[0], r[1], r[2]) for r in rows], key=lambda r: (r[0] is not None, r[0] or ""))
    assert got == [(None, 1, None), ("A", 2, 9.0), ("B", 1, 25.0), ("C", 3, 70.0), ("D", 1, 0.0)]


def test_feature_job_writes_sorted_features_and_summary(spark, ties_dir, scratch):
    from ledgerflow.plans import feature_job as fj

    out = fj.run_feature_job(spark, f"{ties_dir}/transactions.parquet", scratch)
    summary = [r[0] for r in spark.read.parquet(out.summary_path).collect()]
    assert summary == [None, "A", "B", "C", "D"]
    files = spark.read.parquet(out.features_path).withColumn("_f", F.input_file_name())
    ordered = files.orderBy("_f").select("user_id", "event_timestamp").collect()
    keys = [((r[0] is not None), r[0] or 0, r[1]) for r in ordered]
    assert keys == sorted(keys)


def _brute_force_average(rows):
    out = {}
    for user, ts in {(u, t) for _, u, _, t in rows}:
        amounts = [a for _, u, a, t in rows if u == user and t <= ts and a is not None]
        out[(user, ts)] = sum(amounts) / len(amounts) if amounts else None
    return out


def test_cumulative_average_with_a_hot_user_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = 77777 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])
        second = rng.randrange(0, 3 * 86400, 600)
        amount = rng.choice([None, round(rng.uniform(-5, 500), 2), 0.0])
        rows.append((i, user, amount, second))
    df = spark.createDataFrame(
        [(i, u, a, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)) for i, u, a, s in rows],
        "txn_id bigint, user_id bigint, transaction_amount double, event_timestamp timestamp_ntz")
    expected = _brute_force_average(rows)
    split = feat.cumulative_average(df, block="HOUR")
    whole = feat.cumulative_average(df)
    for result in (split, whole):
        got = result.select("user_id", "event_timestamp", "rolling_avg_amount").collect()
        assert len(got) == len(rows)
        _check(got, expected)


def _check(got, expected):
    for user, ts, avg in got:
        second = int((ts - dt.datetime(2024, 1, 1)).total_seconds())
        want = expected[(user, second)]
        if want is None:
            assert avg is None
        else:
            assert math.isclose(avg, want, rel_tol=1e-9, abs_tol=1e-9)


def test_split_users_keep_the_sorted_feature_table_exact(spark, odd_dir, scratch):
    from ledgerflow.sources import read_transactions

    tx = read_transactions(spark, odd_dir)
    feat.features_in_user_time_order(tx, block="HOUR").write.parquet(f"{scratch}/split")
    written = spark.read.parquet(f"{scratch}/split").withColumn("_file", F.input_file_name())
    keys = [((r[0] is not None), r[0] or 0, r[1]) for r in
            written.orderBy("_file").select("user_id", "event_timestamp").collect()]
    assert keys == sorted(keys)
    plain = {r[0]: r[1] for r in feat.cumulative_average(tx).select("txn_id", "rolling_avg_amount").collect()}
    for txn_id, avg in written.select("txn_id", "rolling_avg_amount").collect():
        want = plain[txn_id]
        assert (avg is None and want is None) or math.isclose(avg, want, rel_tol=1e-9, abs_tol=1e-9)


def test_nanoseconds_keep_every_microsecond(spark):
    """Made-up times from before and after 1970, each a few nanoseconds past its microsecond."""
    micros = [sign * (1_704_067_200_000_000 + 7_919_331 * k) for k in range(3000) for sign in (1, -1)]
    rows = spark.createDataFrame([(m, m * 1000 + 1 + m % 998) for m in micros], "us long, ns long")
    found = rows.withColumn("back", txo.epoch_micros_ntz(txo.nanos_to_micros_ntz(F.col("ns"))))
    assert found.where("back <> us or back is null").count() == 0
