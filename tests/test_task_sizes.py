"""Tasks that group or sort rows keep their size as tables grow, and rows are moved no more than needed."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import features as feat
from ledgerflow.operators import keys, serving_skew
from ledgerflow.operators import transactions as txo
from ledgerflow.operators.trailing import trailing_features
from ledgerflow.plans import feature_job as fj
from ledgerflow.streaming.line_windows import LineWindowJob


@pytest.fixture
def tx(spark):
    """100 made-up transactions of 5 users, two at each time, in 2 files."""
    n = F.col("id")
    return spark.range(100).select(
        n.alias("txn_id"), (n % 5).alias("user_id"), (n * 1.5).alias("transaction_amount"),
        F.timestamp_add("SECOND", F.floor(n / 10) * 5 + n % 5, F.lit("2024-01-01").cast("timestamp_ntz")).alias("event_timestamp"),
        F.lit("A").alias("category_code"), F.concat(F.lit("part_"), n % 2, F.lit(".parquet")).alias("source_file"))


def first_shuffle(df) -> tuple[str, int, bool]:
    """Key and task count of the shuffle next to the input, and whether rows are grouped before it."""
    lines = df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    last = [x for x in lines.splitlines() if "Exchange" in x][-1]
    key, tasks = re.search(r"hashpartitioning\((\w+)#.*?, (\d+)\)", last).groups()
    return key, int(tasks), "Aggregate" in lines.splitlines()[-1] or "Aggregate" in lines.split(last)[-1]


@pytest.mark.parametrize("query, key", [(txo.dedup_transactions, "txn_id"), (txo.file_stats, "txn_id"), (txo.timestamp_ties, "user_id")])
def test_rows_are_grouped_in_tasks_of_even_size(tx, monkeypatch, query, key):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    assert first_shuffle(query(tx)) == (key, 11, False)
    monkeypatch.setattr(keys, "TASK_ROWS", 50)
    assert first_shuffle(query(tx)) == (key, 3, False)


def test_results_do_not_depend_on_task_size(tx, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    twice = tx.unionByName(tx.where("txn_id < 20"))
    assert txo.dedup_transactions(twice).count() == 100
    stats = {r.source_file: r for r in txo.file_stats(twice).collect()}
    assert {f: (r.row_count, r.distinct_txns, r.repeated_rows) for f, r in stats.items()} == {
        "part_0.parquet": (60, 50, 10), "part_1.parquet": (60, 50, 10)}
    ties = txo.timestamp_ties(twice).collect()
    assert len(ties) == 50 and sum(r.row_count for r in ties) == 120 and all(r.distinct_txns == 2 for r in ties)


def shuffles(df) -> int:
    return sum("Exchange" in line for line in df._jdf.queryExecution().executedPlan().toString().splitlines())


def test_a_moving_window_takes_one_shuffle_of_the_rows(tx):
    # The others are the daily totals and their running sums.
    assert shuffles(trailing_features(tx)) == 3


def test_the_feature_table_is_merged_and_ordered_in_one_shuffle(tx):
    features = feat.with_features(tx).localCheckpoint()
    merged = txo.sort_features(fj.merge_feature_table(features, features.where("txn_id < 5")))
    assert shuffles(merged) == 1 and merged.count() == 100
    assert merged.exceptAll(features).isEmpty()


def test_the_summary_reads_rows_whose_copies_are_gone(spark, tx, scratch, monkeypatch):
    tx.unionByName(tx).write.parquet(f"{scratch}/in")
    read = []
    monkeypatch.setattr(fj, "write_summary", lambda rows, path: read.extend(rows.inputFiles()))
    out = fj.run_feature_job(spark, f"{scratch}/in", f"{scratch}/out", dedup=True)
    assert read and all(out.features_path in name for name in read)


def test_landed_amounts_are_grouped_in_tasks_of_even_size(tx, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    plans = []
    monkeypatch.setattr(serving_skew, "stored", lambda df, name: plans.append(first_shuffle(df)) or df.localCheckpoint())
    serving_skew.serving_skew(tx)
    assert plans[0] == ("user_id", 11, False)


def test_only_unusable_lines_are_kept_as_text(spark, scratch, monkeypatch):
    """Made-up lines: one event and one that is no JSON."""
    lines = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), '{"event_id": 1, "timestamp": 1.0, "type": "view"}'),
                                   (2, 1, dt.datetime(2024, 1, 1), "broken")], "line_no long, run_id long, arrival_ts timestamp, line string")
    lines.write.parquet(f"{scratch}/in")
    kept = []
    monkeypatch.setattr(LineWindowJob, "_advance", lambda self, decoded, attempt: kept.extend(decoded.select("line_no", "line").collect()))
    job = LineWindowJob(spark, f"{scratch}/in", f"{scratch}/out")
    job.run_available()
    assert sorted(map(tuple, kept)) == [(1, None), (2, "broken")]
    assert [r.line for r in job.quarantined().collect()] == ["broken"]


def test_windows_read_decoded_events_from_files(spark, scratch, monkeypatch):
    """A made-up event; kept in memory, events would have as many parts as the cluster has cores, of any size."""
    line = '{"event_id": 1, "timestamp": 1.0, "type": "view"}'
    spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), line)], "line_no long, run_id long, arrival_ts timestamp, line string").write.parquet(f"{scratch}/in")
    read = []
    monkeypatch.setattr(LineWindowJob, "_advance", lambda self, decoded, attempt: read.extend(decoded.inputFiles()))
    LineWindowJob(spark, f"{scratch}/in", f"{scratch}/out").run_available()
    assert read and all(f"{scratch}/out/decoded" in name for name in read)
