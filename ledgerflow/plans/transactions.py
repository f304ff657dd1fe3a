"""Batch queries over landed transactions.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame.  Queries that are defined by what they write (the
feature job, exports, state tables) write under a fresh folder inside the
cluster's shared folder and return the written data read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import features as feat
from ledgerflow.operators import transactions as txo
from ledgerflow.operators.drift import largest_gap, mix_change
from ledgerflow.operators.forecast import forecast_spending
from ledgerflow.operators.keys import join_null_safe
from ledgerflow.operators.percentiles import approx_percentiles, exact_percentiles
from ledgerflow.operators.serving_skew import serving_skew
from ledgerflow.operators.trailing import trailing_features
from ledgerflow.operators.user_days import user_days
from ledgerflow.plans import feature_job as fj
from ledgerflow.plans.user_state import UserTotalsTable
from ledgerflow.session import new_work_path
from ledgerflow.sources import read_transactions, table_path

#: Point in time of the as-of user features.
DEFAULT_AS_OF = dt.datetime(2024, 1, 15, 0, 0, 0)


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed transactions, read with the declared schema."""
    return fj.read_landed(spark, table_path(base_dir, "transactions"))


def sink_parquet_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the transactions twice to one place, the second write replacing the first; read back."""
    path = new_work_path(spark, "sink_parquet_overwrite")
    rows = read_transactions(spark, base_dir)
    rows.write.mode("overwrite").parquet(path)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category summary in category order, NULL first."""
    return txo.sort_summary(txo.category_summary(read_transactions(spark, base_dir)))


def sort_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table in user (NULL first) then time order, ordered by the one shuffle that computes it."""
    return feat.features_in_user_time_order(read_transactions(spark, base_dir))


def log_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + amount) for every transaction."""
    tx = read_transactions(spark, base_dir)
    return feat.with_log_feature(tx).select("txn_id", "user_id", "transaction_amount", "log_transaction")


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's user's cumulative mean amount up to its time."""
    tx = read_transactions(spark, base_dir).select("txn_id", "user_id", "event_timestamp", "transaction_amount")
    return feat.cumulative_average(tx).select("txn_id", "user_id", "event_timestamp",
                                              "transaction_amount", "rolling_avg_amount")


def deviation_from_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed gap between each amount and its user's cumulative mean."""
    tx = read_transactions(spark, base_dir).select("txn_id", "user_id", "event_timestamp", "transaction_amount")
    out = feat.with_deviation(feat.cumulative_average(tx))
    return out.select("txn_id", "user_id", "event_timestamp", "transaction_amount", "amount_diff_from_avg")


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category code: rows with a user and total amount; written sorted, then read back."""
    path = new_work_path(spark, "category_summary")
    fj.write_summary(read_transactions(spark, base_dir), path)
    return spark.read.parquet(path)


def feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch feature job; returns the written feature table."""
    out = fj.run_feature_job(spark, table_path(base_dir, "transactions"), new_work_path(spark, "feature_job"))
    return spark.read.parquet(out.features_path)


def deduplicated_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature job over one row per transaction id."""
    out = fj.run_feature_job(spark, table_path(base_dir, "transactions"),
                             new_work_path(spark, "deduplicated_feature_job"), dedup=True)
    return spark.read.parquet(out.features_path)


def newest_file(tx: DataFrame) -> DataFrame:
    """The landing file with the largest number, as a one-row ``source_file`` table."""
    files = tx.select("source_file").distinct().withColumn("_num", txo.file_number(F.col("source_file")))
    return files.orderBy(F.col("_num").desc_nulls_last(), F.col("source_file").desc()).limit(1).select("source_file")


def incremental_feature_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the newest landing file into the feature table built from the others.

    The existing table is first built by the feature job over the earlier
    files; the update then emits every row of the new file and every
    earlier row whose cumulative average the new file changes.
    """
    tx = read_transactions(spark, base_dir)
    new_files = newest_file(tx)
    work = new_work_path(spark, "incremental_feature_update")
    old_rows = join_null_safe(tx, new_files, ["source_file"], "left_anti")
    fj.write_summary(old_rows, f"{work}/v1/summary")
    feat.features_in_user_time_order(old_rows).write.parquet(f"{work}/v1/features")
    return fj.run_incremental_update(spark, tx, f"{work}/v1/features", f"{work}/v1/summary",
                                     new_files, f"{work}/v2")


def transaction_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every row against the feature job's input rules.

    Valid rows go to ``clean/``, failing rows with their reason to
    ``quarantine/``; the result lists every row with its reason (NULL when valid).
    """
    work = new_work_path(spark, "transaction_validation")
    checked = txo.with_reject_reason(read_transactions(spark, base_dir))
    checked.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(f"{work}/clean")
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{work}/quarantine")
    clean = spark.read.parquet(f"{work}/clean").select("txn_id", "source_file", F.lit(None).cast("string").alias("reject_reason"))
    bad = spark.read.parquet(f"{work}/quarantine").select("txn_id", "source_file", "reject_reason")
    return clean.unionByName(bad)


def transaction_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.dedup_transactions(read_transactions(spark, base_dir))


def user_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user totals kept in a state table, upserted one landed file at a time."""
    tx = read_transactions(spark, base_dir)
    table = UserTotalsTable(spark, new_work_path(spark, "user_running_totals"))
    files = [r[0] for r in tx.select("source_file").distinct()
             .withColumn("_num", txo.file_number(F.col("source_file")))
             .orderBy("_num", "source_file").collect()]
    for name in files:
        table.apply_files(tx, [name])
    return table.read()


def chunked_transaction_export(spark: SparkSession, base_dir: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Write the transactions as Parquet files of at most ``chunk_rows`` rows; read them back."""
    path = new_work_path(spark, "chunked_transaction_export")
    export_chunked(read_transactions(spark, base_dir), path, chunk_rows)
    return spark.read.parquet(path)


def export_chunked(df: DataFrame, path: str, chunk_rows: int) -> None:
    """Replace ``path`` with Parquet files holding at most ``chunk_rows`` rows each."""
    df.write.mode("overwrite").option("maxRecordsPerFile", chunk_rows).parquet(path)


def user_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.user_summary(read_transactions(spark, base_dir))


def top_users_by_transactions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return txo.top_users(read_transactions(spark, base_dir), k)


def category_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.category_daily_volume(read_transactions(spark, base_dir))


def daily_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.daily_user_activity(read_transactions(spark, base_dir))


def user_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.user_category_mix(read_transactions(spark, base_dir))


def user_feature_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return txo.user_features_as_of(read_transactions(spark, base_dir), instant)


def timestamp_tie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.timestamp_ties(read_transactions(spark, base_dir))


def late_transaction_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.late_rows(read_transactions(spark, base_dir))


def round_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = read_transactions(spark, base_dir)
    return tx.select("txn_id", "transaction_amount",
                     txo.round_half_even(F.col("transaction_amount")).alias("rounded_amount"))


def timestamp_to_micros(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nanosecond epoch values built from each row's time, turned back into microsecond timestamps."""
    tx = read_transactions(spark, base_dir)
    ns = txo.epoch_micros_ntz(F.col("event_timestamp")) * F.lit(1000) + F.pmod(F.col("txn_id"), F.lit(1000))
    with_ns = tx.select("txn_id", ns.alias("ts_ns"))
    return with_ns.select("txn_id", "ts_ns", txo.nanos_to_micros_ntz(F.col("ts_ns")).alias("event_timestamp_us"))


def transaction_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return txo.file_stats(read_transactions(spark, base_dir))


def amount_percentiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50/p95/p99 of amounts per category, without gathering a category in one task."""
    tx = read_transactions(spark, base_dir).select("category_code", "transaction_amount")
    pct = exact_percentiles(tx, ["category_code"], "transaction_amount")
    groups = txo.amounts_of(tx)
    return join_null_safe(groups, pct, ["category_code"], "left").select(
        "category_code", "n_amounts", "p50", "p95", "p99")


def approx_amount_percentiles_by_category(spark: SparkSession, base_dir: str,
                                          accuracy: int = 10000) -> DataFrame:
    tx = read_transactions(spark, base_dir).select("category_code", "transaction_amount")
    return approx_percentiles(tx, ["category_code"], "transaction_amount",
                              accuracy=accuracy, count_name="n_amounts").select(
        "category_code", "n_amounts", "p50", "p95", "p99")


def trailing_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction with its user's count and average of the seven days before it, and the time since the last one.

    Nothing at or after a transaction's own time counts, so a model trained on these
    features sees what was known then.
    """
    found = trailing_features(read_transactions(spark, base_dir), days=7)
    return found.select("txn_id", "user_id", "event_timestamp", "transaction_amount", F.col("txn_count").alias("txn_count_7d"),
                        F.col("avg_amount").alias("avg_amount_7d"), "seconds_since_previous")


def daily_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each day's amounts and category mix are from those of the day before, from 0 (same) to 1."""
    rows = read_transactions(spark, base_dir).select(F.col("event_timestamp").cast("date").alias("day"), "transaction_amount", "category_code")
    amounts = largest_gap(rows, "transaction_amount").withColumnRenamed("distance", "amount_distance")
    mix = mix_change(rows, "category_code").withColumnRenamed("distance", "category_distance")
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("txn_count")).join(amounts, "day", "left").join(mix, "day", "left").select(
        "day", "txn_count", "amount_distance", "category_distance")


def user_deviation_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the transactions furthest above and furthest below the user's cumulative average."""
    return feat.deviation_extremes(read_transactions(spark, base_dir))


def labelled_user_features(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2024, 1, 8), last: dt.date = dt.date(2024, 1, 24),
                           split: dt.date = dt.date(2024, 1, 22)) -> DataFrame:
    """Per user and day, what was known as the day began and what the user spent in the next seven days.

    Days whose seven days end by ``split`` are for training and days from ``split`` on for
    testing.  Those between are left out, so no training label overlaps a test day.
    """
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    used = [day for day in days if day >= split or day + dt.timedelta(days=7) <= split]
    found = user_days(txo.dedup_transactions(read_transactions(spark, base_dir)), used)
    return found.select("user_id", "day", F.col("txn_count").alias("txn_count_7d"), F.col("spent").alias("spent_7d"), "avg_amount", "days_since_last",
                        F.col("spent_next").alias("spent_next_7d"), F.when(F.col("day") >= F.lit(split), "test").otherwise("train").alias("split"))


def weekly_spend_forecast(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2024, 1, 24)) -> DataFrame:
    """What each user was expected to spend in the week from ``day`` on, beside the week before and what was then spent."""
    found = forecast_spending(txo.dedup_transactions(read_transactions(spark, base_dir)), day)
    return found.select("user_id", F.col("spent").alias("spent_last_7d"), F.col("spent_next").alias("spent_next_7d"),
                        F.col("predicted_next").alias("predicted_next_7d"))


def training_serving_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing file, how far the user averages known when it landed are from those computed with all files."""
    return serving_skew(read_transactions(spark, base_dir))
