"""The command line generates transactions and runs the feature job on them."""

from __future__ import annotations

from ledgerflow import cli


def test_generate_then_feature_job(spark, scratch):
    cli.main(["generate-transactions", "--rows", "3000", "--chunk-rows", "1000", "--output", f"{scratch}/tx"])
    cli.main(["feature-job", "--input", f"{scratch}/tx", "--output", f"{scratch}/out"])
    features = spark.read.parquet(f"{scratch}/out/features")
    summary = spark.read.parquet(f"{scratch}/out/summary")
    assert features.count() == 3000
    assert sorted(r[0] for r in summary.collect()) == ["A", "B", "C", "D"]
    assert summary.agg({"total_transactions": "sum"}).head()[0] == 3000
