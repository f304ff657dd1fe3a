"""Summaries, checks and reshaping of landed transactions.

All functions take and return DataFrames.  Category codes are used exactly
as stored (case and white space matter, the empty string is a value and
NULL is its own group); repeated rows count each time they occur.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.keys import dealt_by_key

#: The category codes the feature job's input is meant to hold.
VALID_CATEGORIES = ["A", "B", "C", "D"]

#: The epoch as a zone-less time, written as text so no time zone touches it.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal with the wall-clock reading of ``value``.

    A naive ``datetime`` handed to ``lit`` is read in the Python process's
    local zone; going through text keeps the wall clock as written.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def category_summary(tx: DataFrame) -> DataFrame:
    """Per category: rows with a user, and the total of non-null amounts.

    A partial aggregate runs before the shuffle, so even a category holding
    half of all rows sends one small row per task.
    """
    return (tx.groupBy("category_code")
            .agg(F.count("user_id").alias("total_transactions"),
                 F.sum("transaction_amount").alias("total_volume")))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Category order, NULL first."""
    return summary.orderBy(F.col("category_code").asc_nulls_first())


def sort_features(features: DataFrame, *tie_break: str) -> DataFrame:
    """Global order by user then time (NULL users first), with optional tie-break columns.

    A range shuffle samples the keys, so one hot user is split by time over
    several output partitions rather than landing in one.
    """
    order = [F.col("user_id").asc_nulls_first(), F.col("event_timestamp").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in tie_break]
    return features.orderBy(*order)


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """One row per ``txn_id``; rows sharing a ``txn_id`` are copies."""
    return dealt_by_key(tx, "txn_id").dropDuplicates(["txn_id"])


def reject_reason() -> Column:
    """The first validation rule a transaction fails, or NULL if it passes."""
    user = F.col("user_id")
    amount = F.col("transaction_amount")
    cat = F.col("category_code")
    return (F.when(user.isNull(), F.lit("null_user"))
            .when(amount.isNull(), F.lit("null_amount"))
            .when(amount < 0, F.lit("negative_amount"))
            .when(cat.isNull() | ~cat.isin(*VALID_CATEGORIES), F.lit("bad_category")))


def with_reject_reason(tx: DataFrame) -> DataFrame:
    return tx.withColumn("reject_reason", reject_reason())


def user_totals(tx: DataFrame) -> DataFrame:
    """Per non-null user: rows, non-null amounts, their sum and mean, latest time.

    Every column is a mergeable aggregate, so totals of separate batches of
    files combine exactly into the totals of all files (see
    :func:`merge_user_totals`).
    """
    return (tx.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count("transaction_amount").alias("amount_count"),
                 F.sum("transaction_amount").alias("amount_sum"),
                 F.max("event_timestamp").alias("last_event_timestamp"))
            .select("user_id", "txn_count", "amount_count", "amount_sum",
                    (F.col("amount_sum") / F.col("amount_count")).alias("avg_amount"),
                    "last_event_timestamp"))


def merge_user_totals(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert per-user totals: counts and sums add, the latest time is the max."""
    s, d = state.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.user_id") == F.col("d.user_id"), "full_outer")

    def add(c: str) -> Column:
        return F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))

    amount_sum = (F.when(F.col("s.amount_sum").isNull() & F.col("d.amount_sum").isNull(), F.lit(None))
                  .otherwise(F.coalesce(F.col("s.amount_sum"), F.lit(0.0))
                             + F.coalesce(F.col("d.amount_sum"), F.lit(0.0))).cast("double"))
    merged = joined.select(
        F.coalesce(F.col("s.user_id"), F.col("d.user_id")).alias("user_id"),
        add("txn_count").alias("txn_count"),
        add("amount_count").alias("amount_count"),
        amount_sum.alias("amount_sum"),
        F.greatest(F.col("s.last_event_timestamp"), F.col("d.last_event_timestamp")).alias("last_event_timestamp"),
    )
    return merged.select("user_id", "txn_count", "amount_count", "amount_sum",
                         (F.col("amount_sum") / F.col("amount_count")).alias("avg_amount"),
                         "last_event_timestamp")


def user_summary(tx: DataFrame) -> DataFrame:
    """Per user (NULL users one row): counts, amount statistics, first and last time."""
    return (tx.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count("transaction_amount").alias("amount_count"),
                 F.sum("transaction_amount").alias("total_amount"),
                 F.avg("transaction_amount").alias("avg_amount"),
                 F.min("transaction_amount").alias("min_amount"),
                 F.max("transaction_amount").alias("max_amount"),
                 F.min("event_timestamp").alias("first_ts"),
                 F.max("event_timestamp").alias("last_ts")))


def top_users(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rows, ties to the smaller id, with their share of all rows.

    The per-user counts are reduced to ``k`` rows by a top-k sort (each task
    keeps its own top ``k``), and the total is a one-row aggregate.
    """
    per_user = tx.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("txn_count"))
    top = per_user.orderBy(F.col("txn_count").desc(), F.col("user_id").asc()).limit(k)
    total = tx.agg(F.count(F.lit(1))).scalar()
    rank = F.row_number().over(Window.orderBy(F.col("txn_count").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "txn_count",
                      (F.col("txn_count") / total).alias("share"))


def category_daily_volume(tx: DataFrame) -> DataFrame:
    return (tx.groupBy(F.to_date("event_timestamp").alias("day"), "category_code")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("transaction_amount").alias("total_volume")))


def daily_user_activity(tx: DataFrame) -> DataFrame:
    """Per day: rows, distinct non-null users and total volume.

    The distinct count is planned as a two-level aggregation (first by day
    and user, then by day), so no day's users are gathered in one place.
    """
    return (tx.groupBy(F.to_date("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_distinct("user_id").alias("active_users"),
                 F.sum("transaction_amount").alias("total_volume")))


def user_category_mix(tx: DataFrame) -> DataFrame:
    """Per non-null user, rows per exact category code, one column per code."""
    cat = F.col("category_code")
    counts = [F.count(F.when(cat == F.lit(code), F.lit(1))).alias(f"count_{code.lower()}")
              for code in VALID_CATEGORIES]
    other = F.count(F.when(cat.isNull() | ~cat.isin(*VALID_CATEGORIES), F.lit(1))).alias("count_other")
    return tx.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*counts, other)


def user_features_as_of(tx: DataFrame, instant: _dt.datetime) -> DataFrame:
    """Each user's row count, mean amount and latest time over rows at or before ``instant``."""
    return (tx.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") <= ntz_literal(instant)))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.avg("transaction_amount").alias("avg_amount"),
                 F.max("event_timestamp").alias("last_event_timestamp")))


def timestamp_ties(tx: DataFrame) -> DataFrame:
    """(user, time) pairs held by two or more rows, with their distinct transaction count."""
    rows = tx.where(F.col("user_id").isNotNull()).select("user_id", "event_timestamp", "txn_id")
    return (dealt_by_key(rows, "user_id", "event_timestamp", of=tx)
            .groupBy("user_id", "event_timestamp")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("txn_id").alias("distinct_txns"))
            .where(F.col("row_count") >= 2))


def file_number(source_file: Column) -> Column:
    """The integer between the last ``_`` and ``.parquet`` of a landing file name."""
    return F.regexp_extract(source_file, r"_(\d+)\.parquet$", 1).try_cast("bigint")


def late_rows(tx: DataFrame) -> DataFrame:
    """Rows older than the latest time of any earlier-landed file.

    The per-file maxima form a table with one row per landing file; a running
    maximum over it gives each file the latest time landed before it, which
    is joined back to the rows on the file name.
    """
    files = (tx.groupBy("source_file")
             .agg(F.max("event_timestamp").alias("_file_max"))
             .withColumn("_num", file_number(F.col("source_file"))))
    earlier = Window.orderBy("_num").rangeBetween(Window.unboundedPreceding, -1)
    files = files.select("source_file", F.max("_file_max").over(earlier).alias("prior_max_ts"))
    rows = tx.select("txn_id", "source_file", "event_timestamp").join(files, "source_file")
    return (rows.where(F.col("event_timestamp") < F.col("prior_max_ts"))
            .select("txn_id", "source_file", "event_timestamp", "prior_max_ts",
                    F.timestamp_diff("SECOND", F.col("event_timestamp"), F.col("prior_max_ts")).alias("late_seconds")))


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """``rint(x * 10^d) / 10^d``: the product in double precision, halves to even."""
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def epoch_micros_ntz(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts)


def nanos_to_micros_ntz(ns: Column) -> Column:
    """A zone-less timestamp at ``floor(ns / 1000)`` microseconds after the epoch.

    Integer floor division keeps all 19 digits (a double would not) and
    rounds towards minus infinity, so times before 1970 land on the right
    microsecond.
    """
    micros = F.call_function("div", ns - F.pmod(ns, F.lit(1000)), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def file_stats(tx: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct ids, repeated rows, NULL users, time range."""
    rows = tx.select("source_file", "txn_id", "user_id", "event_timestamp")
    return (dealt_by_key(rows, "txn_id", of=tx).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("txn_id").alias("distinct_txns"),
                 F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("null_user_rows"),
                 F.min("event_timestamp").alias("min_ts"),
                 F.max("event_timestamp").alias("max_ts"))
            .select("source_file", "row_count", "distinct_txns",
                    (F.col("row_count") - F.col("distinct_txns")).alias("repeated_rows"),
                    "null_user_rows", "min_ts", "max_ts"))


def amounts_of(tx: DataFrame) -> DataFrame:
    """Per category, the count of non-null amounts (groups with none included)."""
    return tx.groupBy("category_code").agg(F.count("transaction_amount").alias("n_amounts"))
