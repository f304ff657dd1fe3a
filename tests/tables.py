"""Small hand-made tables, written as a landed-table folder for the queries."""

from __future__ import annotations

import datetime as dt
import json

from ledgerflow import schemas

BASE = dt.datetime(2024, 1, 1)
BASE_UTC = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_EPOCH = 1704067200


def write_table(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schemas.SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")


def transaction(txn_id, user, second, amount, category, source="data_part_0.parquet"):
    return (txn_id, user, amount, BASE + dt.timedelta(seconds=second), category, source)


def event_line(line_no, run_id, arrival_s, latency_ms, amount, type_, event_id=10000):
    """A well-formed line: created ``latency_ms`` before it arrives ``arrival_s`` after 2024-01-01."""
    arrival_us = (BASE_EPOCH + arrival_s) * 1_000_000
    created_us = round(arrival_us - latency_ms * 1000)
    text = json.dumps({"event_id": event_id, "timestamp": created_us / 1e6, "amount": amount, "type": type_})
    return (line_no, run_id, BASE_UTC + dt.timedelta(microseconds=arrival_us - BASE_EPOCH * 1_000_000), text)


def raw_line(line_no, run_id, arrival_s, text):
    return (line_no, run_id, BASE_UTC + dt.timedelta(seconds=arrival_s), text)


def load_run(run_id, target_rate, started_s, status="completed"):
    return (run_id, "loadgen-01", 9999, target_rate, BASE_UTC + dt.timedelta(seconds=started_s), None, status)
