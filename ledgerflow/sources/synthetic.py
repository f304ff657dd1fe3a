"""Seeded synthetic inputs for load tests: transactions and received event lines.

Both generators are distributed jobs over ``spark.range``.  Every random
draw is a uniform number in [0, 1) derived from ``md5("seed:column:id")``
(its first 8 hex digits divided by 2^32), so the output depends only on the
seed and the row id, never on the number of partitions or executors, and a
test can recompute any value with plain SQL.

Transactions follow the shape of the feature job's input:

========================  ===================================================
column                    distribution
========================  ===================================================
``user_id``               uniform over the 8,999 integers 1000 to 9998
``transaction_amount``    exponential with mean 50, rounded half-even to cents
``event_timestamp``       one per second from 2024-01-01, restarting per file
``category_code``         A 10%, B 20%, C 50%, D 20%
========================  ===================================================

Event lines carry one JSON event each (``event_id`` uniform 10000 to 99999,
``timestamp``, ``amount`` uniform 5 to 500 in cents, ``type`` one of
purchase, refund and view), arriving at a fixed rate per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.events import MICROS
from ledgerflow.operators.transactions import ntz_literal, round_half_even

#: The category codes and their cumulative probabilities (A 0.1, B 0.2, C 0.5, D 0.2).
CATEGORY_THRESHOLDS = [("A", 0.1), ("B", 0.3), ("C", 0.8), ("D", 1.0)]
#: The event types a producer sends, equally likely.
EVENT_TYPES = ["purchase", "refund", "view"]

TRANSACTIONS_START = dt.datetime(2024, 1, 1)


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A uniform draw in [0, 1) fixed by the seed, the column name and the row id."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(float(2 ** 32))


def generate_transactions(spark: SparkSession, num_rows: int, seed: int = 42,
                          chunk_rows: int = 1_000_000) -> DataFrame:
    """``num_rows`` seeded transactions in the landed-table schema.

    Rows are numbered from 0; the clock restarts at 2024-01-01 in every chunk
    of ``chunk_rows`` rows, and ``source_file`` names the chunk
    (``data_part_<n>.parquet``), as chunked landing produces them.
    """
    rid = F.col("id")
    u_user, u_amount, u_cat = (uniform(seed, c, rid) for c in ("user_id", "transaction_amount", "category_code"))
    category = F.when(u_cat < F.lit(CATEGORY_THRESHOLDS[0][1]), F.lit(CATEGORY_THRESHOLDS[0][0]))
    for code, threshold in CATEGORY_THRESHOLDS[1:-1]:
        category = category.when(u_cat < F.lit(threshold), F.lit(code))
    category = category.otherwise(F.lit(CATEGORY_THRESHOLDS[-1][0]))
    start = ntz_literal(TRANSACTIONS_START)
    return spark.range(num_rows).select(
        (rid + F.lit(1)).alias("txn_id"),
        (F.lit(1000) + F.floor(u_user * F.lit(8999))).cast("bigint").alias("user_id"),
        round_half_even(F.lit(-50.0) * F.log(F.lit(1.0) - u_amount)).alias("transaction_amount"),
        F.timestamp_add("SECOND", F.pmod(rid, F.lit(chunk_rows)), start).alias("event_timestamp"),
        category.alias("category_code"),
        F.concat(F.lit("data_part_"), (rid / F.lit(chunk_rows)).cast("bigint").cast("string"),
                 F.lit(".parquet")).alias("source_file"),
    )


def generate_event_lines(spark: SparkSession, num_events: int, rate_per_sec: float,
                         start: dt.datetime, run_id: int = 1, seed: int = 7,
                         latency_us: int = 20) -> DataFrame:
    """``num_events`` received lines of one run arriving at ``rate_per_sec``.

    Each event is stamped ``latency_us`` microseconds before it arrives.
    """
    rid = F.col("id")
    start_us = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp() * MICROS)
    arrival_us = F.lit(start_us) + (rid * F.lit(MICROS / rate_per_sec)).cast("bigint")
    created_s = ((arrival_us - F.lit(latency_us)).cast("decimal(20,0)") / F.lit(MICROS)).cast("decimal(20,6)")
    amount = round_half_even(F.lit(5.0) + F.lit(495.0) * uniform(seed, "amount", rid))
    type_ = F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]),
                         (F.floor(uniform(seed, "type", rid) * F.lit(len(EVENT_TYPES))) + F.lit(1)).cast("int"))
    event_id = (F.lit(10000) + F.floor(uniform(seed, "event_id", rid) * F.lit(90000))).cast("bigint")
    line = F.to_json(F.struct(event_id.alias("event_id"), created_s.alias("timestamp"),
                              amount.alias("amount"), type_.alias("type")))
    return spark.range(num_events).select(
        (rid + F.lit(1)).alias("line_no"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.timestamp_micros(arrival_us).alias("arrival_ts"),
        line.alias("line"),
    )
