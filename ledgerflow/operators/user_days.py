"""What was known of each user as a day began, and what the user spent afterwards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_days(tx: DataFrame, days: Sequence[dt.date], span: int = 7) -> DataFrame:
    """One row per day of ``days`` and non-null user with a transaction before that day.

    ``txn_count`` and ``spent`` cover the ``span`` days before the day, ``avg_amount``,
    ``days_since_last``, ``txns_before``, ``spent_before`` and ``days_known`` all days
    before it, and ``spent_next`` the ``span`` days from it on.
    Days begin at midnight, so transactions are first added up by user and day; a user then
    has no more rows than days, however many transactions there are.
    """
    number = F.unix_date(F.col("event_timestamp").cast("date"))
    daily = tx.where("user_id is not null and event_timestamp is not null").groupBy("user_id", number.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("transaction_amount").alias("amounts"), F.sum("transaction_amount").alias("total"),
        F.max("event_timestamp").alias("last"))
    asked = F.array(*[F.lit((day - dt.date(1970, 1, 1)).days) for day in sorted(set(days))])
    first = Window.partitionBy("user_id")
    # A day's mark has no transactions of its own; only users known before the day get one.
    known = daily.withColumn("first", F.min("day").over(first))
    marks = known.where("day = first").select("user_id", F.explode(F.filter(asked, lambda d: d > F.col("first"))).alias("day"), F.lit(True).alias("mark"))
    by_day = first.orderBy("day")
    past, before, ahead = by_day.rangeBetween(-span, -1), by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(0, span - 1)
    none = F.lit(0.0)
    found = known.drop("first").unionByName(marks, allowMissingColumns=True).select(
        "user_id", "mark", F.date_from_unix_date("day").alias("day"), F.coalesce(F.sum("n").over(past), F.lit(0)).alias("txn_count"),
        F.coalesce(F.sum("total").over(past), none).alias("spent"),
        (F.sum("total").over(before) / F.nullif(F.sum("amounts").over(before), F.lit(0))).alias("avg_amount"),
        F.timestamp_diff("DAY", F.max("last").over(before), F.date_from_unix_date("day").cast("timestamp_ntz")).alias("days_since_last"),
        F.sum("n").over(before).alias("txns_before"), F.coalesce(F.sum("total").over(before), none).alias("spent_before"),
        (F.col("day") - F.min("day").over(before)).alias("days_known"),
        F.coalesce(F.sum("total").over(ahead), none).alias("spent_next"))
    return found.where("mark").drop("mark")
