"""The batch feature job and its incremental and deduplicated forms.

``run_feature_job`` reads landed transaction files with the declared schema,
appends ``log_transaction``, ``rolling_avg_amount`` and
``amount_diff_from_avg`` to every row, and writes two Parquet tables,
replacing earlier output:

* ``features/`` - every input row and column plus the three features,
  ordered by user then time;
* ``summary/`` - per category code, rows with a user and total amount,
  ordered by category with NULL first.

The summary needs none of the features.  It reads three columns of the written
feature table, which holds every input row once the copies are gone.  Errors propagate, so a failed run
fails the calling process.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import features as feat
from ledgerflow.operators import transactions as txo
from ledgerflow.operators.keys import join_null_safe


#: Users that are sent to every task, at most.
FEW_USERS = 200_000


@dataclass(frozen=True)
class FeatureOutputs:
    features_path: str
    summary_path: str


def read_landed(spark: SparkSession, *paths: str) -> DataFrame:
    """All landed transaction files under ``paths``, with the declared schema."""
    return spark.read.schema(schemas.TRANSACTIONS).parquet(*paths)


def build_features(tx: DataFrame) -> DataFrame:
    """The feature table's rows (unsorted)."""
    return feat.with_features(tx)


def write_features(features: DataFrame, path: str) -> None:
    txo.sort_features(features).write.mode("overwrite").parquet(path)


def write_summary(tx: DataFrame, path: str) -> None:
    """The summary is one row per category code, so a single ordered file holds it."""
    txo.sort_summary(txo.category_summary(tx)).coalesce(1).write.mode("overwrite").parquet(path)


def run_feature_job(spark: SparkSession, input_paths: list[str] | str, output_path: str,
                    dedup: bool = False) -> FeatureOutputs:
    """Run the feature job; with ``dedup`` repeated transaction rows are removed first.

    Every user's history is cut into time blocks, so that no task needs all of one
    user's rows.
    """
    paths = [input_paths] if isinstance(input_paths, str) else list(input_paths)
    tx = read_landed(spark, *paths)
    if dedup:
        tx = txo.dedup_transactions(tx)
    out = FeatureOutputs(f"{output_path}/features", f"{output_path}/summary")
    feat.features_in_user_time_order(tx).write.mode("overwrite").parquet(out.features_path)
    write_summary(spark.read.schema(schemas.FEATURES).parquet(out.features_path), out.summary_path)
    return out


def changed_features(tx: DataFrame, new_files: DataFrame) -> DataFrame:
    """Feature rows that a set of newly landed files adds or changes.

    ``new_files`` has one column ``source_file``.  Only users with a row in
    the new files can change, so if they are few, only their rows are compared.  A row is emitted when it comes from a new
    file, or when the mean of the user's amounts up to its time differs with and
    without the new files.  The two means are compared as exact fractions of whole
    billionths, so rounding neither hides a change nor makes one up.  A new amount too
    large for that counts as a change of every row that it reaches.
    """
    tagged = join_null_safe(tx, new_files.select("source_file").distinct().withColumn("_new", F.lit(True)),
                            ["source_file"], "left").withColumn("_new", F.coalesce(F.col("_new"), F.lit(False)))
    users = tagged.where("_new").select("user_id").distinct()
    if users.limit(FEW_USERS + 1).count() <= FEW_USERS:
        tagged = join_null_safe(tagged, F.broadcast(users), ["user_id"], "left_semi")
    amount, exact = F.col("transaction_amount"), feat.in_billionths(F.col("transaction_amount"))
    totals = feat.with_running_totals(tagged, {
        "transaction_amount": amount, "_all": exact, "_late": F.when(F.col("_new"), exact),
        "_huge": F.when(F.col("_new") & exact.isNull() & amount.isNotNull(), F.lit(1))})
    old_count = F.col("_all_count") - F.col("_late_count")
    old_sum = F.col("_all_sum") - F.coalesce("_late_sum", F.lit(0))
    same_mean = (old_count > 0) & (F.try_multiply(F.col("_all_sum"), old_count) == F.try_multiply(old_sum, F.col("_all_count")))
    moved = ((F.col("_late_count") > 0) & ~F.coalesce(same_mean, F.lit(False))) | (F.col("_huge_count") > 0)
    out = (totals.where(F.col("_new") | moved)
           .withColumn("rolling_avg_amount", F.col("transaction_amount_sum") / F.col("transaction_amount_count")))
    out = feat.with_deviation(feat.with_log_feature(out))
    return out.select(*[f.name for f in schemas.FEATURES.fields])


def merge_feature_table(old_features: DataFrame, changed: DataFrame) -> DataFrame:
    """The feature table after replacing changed rows and adding new ones.

    Rows of one ``txn_id`` are copies with equal features, so the old rows of
    every changed ``txn_id`` are dropped and all changed rows are added.  Copies also
    share user and time, so one shuffle brings them together and orders the table.
    Columns that follow from a row alone are computed after it.
    """
    both = old_features.withColumn("_changed", F.lit(False)).unionByName(changed.withColumn("_changed", F.lit(True))).drop(
        "log_transaction", "amount_diff_from_avg")
    copies = Window.partitionBy("user_id", "event_timestamp", "txn_id")
    judged = both.repartitionByRange("user_id", "event_timestamp").withColumn("_replaced", F.max("_changed").over(copies))
    return feat.with_deviation(feat.with_log_feature(judged.where("_changed or not _replaced"))).select(old_features.columns)


def run_incremental_update(spark: SparkSession, tx: DataFrame, feature_path: str,
                           summary_path: str, new_files: DataFrame, output_path: str) -> DataFrame:
    """Merge newly landed files into an existing feature table.

    Writes the merged feature table and the refreshed summary under
    ``output_path`` and returns the changed and new rows as written.  Files
    whose rows are already in the feature table produce no changes, so a
    re-run with the same files changes nothing.
    """
    applied = spark.read.parquet(feature_path).select("source_file").distinct()
    pending = new_files.select("source_file").distinct().join(applied, "source_file", "left_anti")
    changed = changed_features(tx, pending)
    changed_path = f"{output_path}/changed"
    changed.write.mode("overwrite").parquet(changed_path)
    changed_rows = spark.read.parquet(changed_path)
    merged = merge_feature_table(spark.read.parquet(feature_path), changed_rows)
    write_features(merged, f"{output_path}/features")
    summary = spark.read.parquet(summary_path)
    delta = txo.category_summary(join_null_safe(tx, pending, ["source_file"], "left_semi"))
    refreshed = (summary.unionByName(delta).groupBy("category_code")
                 .agg(F.sum("total_transactions").alias("total_transactions"),
                      F.sum("total_volume").alias("total_volume")))
    txo.sort_summary(refreshed).coalesce(1).write.mode("overwrite").parquet(f"{output_path}/summary")
    return changed_rows
