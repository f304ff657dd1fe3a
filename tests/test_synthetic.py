"""Generated inputs do not depend on partitioning and have the intended shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions import events as ev
from ledgerflow.sources.synthetic import generate_event_lines, generate_transactions


def test_transactions_are_the_same_at_any_partition_count(spark):
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    one = generate_transactions(spark, 20000, seed=5, chunk_rows=7000).collect()
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "13")
    many = generate_transactions(spark, 20000, seed=5, chunk_rows=7000).repartition(13).collect()
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(one) == sorted(many)


def test_transaction_distributions(spark):
    df = generate_transactions(spark, 200000, seed=42, chunk_rows=50000)
    stats = df.agg(F.min("user_id"), F.max("user_id"), F.avg("transaction_amount"), F.min("transaction_amount"),
                   F.countDistinct("source_file"), F.max("event_timestamp")).head()
    assert stats[0] >= 1000 and stats[1] <= 9998
    assert 48 < stats[2] < 52 and stats[3] >= 0
    assert stats[4] == 4
    assert stats[5] == dt.datetime(2024, 1, 1) + dt.timedelta(seconds=49999)
    shares = {r[0]: r[1] / 200000 for r in df.groupBy("category_code").count().collect()}
    for code, share in {"A": 0.1, "B": 0.2, "C": 0.5, "D": 0.2}.items():
        assert abs(shares[code] - share) < 0.01
    amount = F.col("transaction_amount")
    assert df.where(F.rint(amount * 100) / 100 != amount).count() == 0


def test_event_lines_decode_as_valid_events(spark):
    lines = generate_event_lines(spark, 5000, 1000.0, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), run_id=3)
    events = ev.with_latency(ev.valid_events(lines))
    assert events.count() == 5000
    stats = events.agg(F.min("latency_ms"), F.max("latency_ms"), F.min("amount"), F.max("amount"),
                       F.countDistinct("type")).head()
    assert stats[0] == stats[1] == 0.02
    assert stats[2] >= 5 and stats[3] <= 500 and stats[4] == 3


def test_nanosecond_parquet_reads_as_microsecond_times(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.types import StructType

    from ledgerflow.sources.tables import read_nanosecond_parquet

    ns = [1704067200123456789, -1_500, 0, 1704067200000000999]
    pq.write_table(pa.table({"k": pa.array([1, 2, 3, 4], pa.int64()),
                             "ts": pa.array(ns, pa.timestamp("ns"))}), f"{scratch}/ns.parquet")
    schema = StructType.fromDDL("k bigint, ts timestamp_ntz")
    rows = {r["k"]: r["ts"] for r in read_nanosecond_parquet(spark, f"{scratch}/ns.parquet", schema, ["ts"]).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert rows[1] == epoch + dt.timedelta(microseconds=1704067200123456)
    assert rows[2] == epoch - dt.timedelta(microseconds=2)
    assert rows[3] == epoch
    assert rows[4] == epoch + dt.timedelta(microseconds=1704067200000000)
