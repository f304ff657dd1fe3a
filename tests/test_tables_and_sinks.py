"""State tables, exports and incremental updates."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import feature_job as fj
from ledgerflow.plans import transactions as tx
from ledgerflow.plans.user_state import UserTotalsTable
from ledgerflow.sources import read_transactions
from tests.conftest import assert_same_rows
from tests.tables import transaction


def _sorted(df):
    return sorted(map(tuple, df.orderBy("user_id").collect()), key=str)


def test_user_totals_per_file_in_any_order_equal_all_at_once(spark, odd_dir, scratch):
    rows = read_transactions(spark, odd_dir)
    files = [r[0] for r in rows.select("source_file").distinct().collect()]
    forward = UserTotalsTable(spark, f"{scratch}/forward")
    backward = UserTotalsTable(spark, f"{scratch}/backward")
    for name in files:
        assert forward.apply_files(rows, [name])
    for name in reversed(files):
        backward.apply_files(rows, [name])
    assert not forward.apply_files(rows, files), "an applied file must not apply again"
    from ledgerflow.operators.transactions import user_totals
    expected = user_totals(rows).toPandas()
    assert_same_rows(forward.read(), expected)
    assert_same_rows(backward.read(), expected)


def test_chunked_export_caps_rows_per_file_and_replaces_the_folder(spark, small_dir, scratch):
    rows = read_transactions(spark, small_dir)
    tx.export_chunked(rows, scratch, 100000)
    tx.export_chunked(rows, scratch, 700)
    back = spark.read.parquet(scratch)
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert max(r[1] for r in per_file) <= 700
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_incremental_update_emits_changes_and_rerun_changes_nothing(spark, mid_dir, scratch):
    rows = read_transactions(spark, mid_dir)
    newest = tx.newest_file(rows)
    old_rows = rows.join(newest, "source_file", "left_anti")
    fj.write_summary(old_rows, f"{scratch}/v1/summary")
    fj.write_features(fj.build_features(old_rows), f"{scratch}/v1/features")
    changed = fj.run_incremental_update(spark, rows, f"{scratch}/v1/features", f"{scratch}/v1/summary",
                                        newest, f"{scratch}/v2")
    full = fj.build_features(rows)
    merged = spark.read.parquet(f"{scratch}/v2/features")
    assert merged.count() == rows.count()
    cols = ["txn_id", "rolling_avg_amount"]
    diff = (merged.select(*cols).alias("m").join(full.select(*cols).alias("f"), "txn_id")
            .where(F.abs(F.col("m.rolling_avg_amount") - F.col("f.rolling_avg_amount")) > 1e-6))
    assert diff.count() == 0
    new_count = rows.join(newest, "source_file", "left_semi").count()
    assert changed.count() >= new_count
    again = fj.run_incremental_update(spark, rows, f"{scratch}/v2/features", f"{scratch}/v2/summary",
                                      newest, f"{scratch}/v3")
    assert again.count() == 0
    summary = spark.read.parquet(f"{scratch}/v2/summary")
    from ledgerflow.operators.transactions import category_summary
    assert_same_rows(summary, category_summary(rows).toPandas(), rel=1e-9)


def test_changed_features_are_exactly_the_new_rows_and_moved_averages(spark):
    old, new = "data_part_0.parquet", "data_part_1.parquet"
    rows = [transaction(1, 1, 0, 10.0, "A", old), transaction(2, 1, 10, 20.0, "A", old),
            transaction(3, 1, 20, 30.0, "A", old), transaction(4, 1, 10, 15.0, "A", new),  # 15 leaves the mean at 10 s, not at 20 s
            transaction(5, 2, 0, 0.1, "A", old), transaction(6, 2, 10, 0.2, "A", old),
            transaction(7, 2, 10, 0.15, "A", new),  # equal means whose doubles can differ in the last bit
            transaction(8, 3, 0, 5.0, "A", old),  # no new row
            transaction(9, 4, 5, 5.0, "A", old), transaction(10, 4, 0, None, "A", new),  # no new amount
            transaction(11, None, 5, 4.0, "A", old), transaction(12, None, 0, 8.0, "A", new),
            transaction(13, 6, 5, 1e7, "A", old), transaction(14, 6, 0, 10000000.00001, "A", new)]
    found = fj.changed_features(spark.createDataFrame(rows, schemas.TRANSACTIONS),
                                spark.createDataFrame([(new,)], "source_file string")).collect()
    assert sorted(r["txn_id"] for r in found) == [3, 4, 7, 10, 11, 12, 13, 14]
    averages = {r["txn_id"]: r["rolling_avg_amount"] for r in found}
    assert (averages[3], averages[4], averages[10], averages[11], averages[12]) == (18.75, 15.0, None, 6.0, 8.0)
