"""Features of a user's recent past over a true moving window.

A row's window reaches back ``days`` days from its own time and ends just before it.
It is three parts that only add up, so nothing cancels: the end of the day on which
the window begins, the whole days between, and the row's own day until its time.

Rows meet by user and day, so no task needs a user's whole history.  Every row goes to
its own day, and its time and amount also to the day ``days`` later, where they leave the
windows one by one.  A header row brings each day what the whole days before it add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.keys import dealt_by_key

_SUMS = ["n", "amounts", "total"]
_DAY_MICROS = 86_400_000_000
_DAY = ["_user", "_day"]


def _summed(over=None) -> list[F.Column]:
    return [(F.sum(f"_{c}").over(over) if over is not None else F.sum(f"_{c}")).alias(f"_{c}") for c in _SUMS]


def trailing_features(tx: DataFrame, days: int = 7, user: str = "user_id", ts: str = "event_timestamp",
                      amount: str = "transaction_amount") -> DataFrame:
    """Append ``txn_count``, ``avg_amount`` (both over the window) and ``seconds_since_previous``.

    The window holds rows of the same user (NULL is one user) from ``days`` days before the
    row's time up to, but not including, that time.  ``seconds_since_previous`` looks back
    without limit and is NULL for a user's first time, as is ``avg_amount`` without an amount.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    timed = tx.select("*", F.col(user).alias("_user"), micros.alias("_at")).withColumn(
        "_day", F.floor(F.col("_at") / F.lit(_DAY_MICROS)).cast("int"))

    # The whole days between, and the latest time of all earlier days.
    daily = timed.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("_n"), F.count(amount).alias("_amounts"), F.sum(amount).alias("_total"),
                                     F.max("_at").alias("_last"))
    earlier = Window.partitionBy("_user").orderBy("_day")
    headers = daily.select(*_DAY, *_summed(earlier.rangeBetween(1 - days, -1)),
                           F.max("_last").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_last"), F.lit("header").alias("_kind"))

    leaving = timed.select("_user", (F.col("_day") + days).alias("_day"), (F.col("_at") + days * _DAY_MICROS).alias("_at"),
                           F.col(amount), F.lit("leaving").alias("_kind"))
    rows = timed.withColumn("_kind", F.lit("own")).unionByName(leaving, allowMissingColumns=True).unionByName(headers, allowMissingColumns=True)
    met = dealt_by_key(rows, *_DAY, of=tx, per_row=2)
    header, gone = F.col("_kind") == "header", F.col("_kind") == "leaving"
    one = {"n": F.lit(1), "amounts": F.col(amount).isNotNull().cast("int"), "total": F.col(amount)}
    met = met.select("*", *[F.when(header, F.col(f"_{c}")).when(~gone, one[c]).alias(f"_in_{c}") for c in _SUMS],
                     *[F.when(gone, one[c]).alias(f"_out_{c}") for c in _SUMS],
                     F.when(header, F.col("_last")).when(~gone, F.col("_at")).alias("_seen"))

    # A header has no time and comes first.  What leaves at a row's time or later is still in its window.
    by_day = Window.partitionBy(*_DAY)
    before = by_day.orderBy(F.col("_at").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, -1)
    staying = by_day.orderBy(F.col("_at").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = met.select("*", *[F.sum(f"_in_{c}").over(before).alias(f"_before_{c}") for c in _SUMS], F.max("_seen").over(before).alias("_previous"),
                       *[F.sum(f"_out_{c}").over(staying).alias(f"_staying_{c}") for c in _SUMS]).where(F.col("_kind") == "own")
    n, amounts, total = [F.coalesce(f"_before_{c}", F.lit(0)) + F.coalesce(f"_staying_{c}", F.lit(0)) for c in _SUMS]
    return found.select(*tx.columns, n.cast("long").alias("txn_count"), F.when(amounts > 0, total / amounts).alias("avg_amount"),
                        F.floor((F.col("_at") - F.col("_previous")) / F.lit(1_000_000)).cast("long").alias("seconds_since_previous"))
