"""Physical plans: shuffles, pruning, and where Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerflow.operators import features as feat
from ledgerflow.operators import transactions as txo
from ledgerflow.plans import events as evq
from ledgerflow.plans import transactions as tx
from ledgerflow.sources import read_transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df, mode: str = "simple") -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_summary_reads_three_columns_and_has_no_window(spark, small_dir):
    text = plan(txo.category_summary(read_transactions(spark, small_dir)), "formatted")
    assert "Window" not in text
    assert "ReadSchema: struct<user_id:bigint,transaction_amount:double,category_code:string>" in text


def test_sorted_feature_table_shuffles_the_rows_once(spark, small_dir):
    text = plan(feat.features_in_user_time_order(read_transactions(spark, small_dir)))
    assert text.count("rangepartitioning") == 1
    # the hash shuffles left are the per-user and per-block pre-aggregates, not the rows
    big_side = text.split("Union")[0]
    assert "hashpartitioning" not in big_side


@pytest.mark.parametrize("query", [evq.json_decode_events, evq.window_reports, evq.load_test_report,
                                   tx.feature_job, tx.running_avg, tx.amount_percentiles_by_category])
def test_batch_queries_run_without_python(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_line_decoding_stays_above_the_validity_filter(spark, small_dir):
    text = plan(evq.json_decode_events(spark, small_dir))
    generate_at = text.index("Generate")
    filter_at = text.index("Filter")
    assert filter_at < generate_at, "the status filter must sit above the parse, not below it"
    assert text.count("from_json") == 1
