"""Property tests: formatting, bucketing and percentiles on generated values."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.functions.formatting import fixed2, shortest2
from ledgerflow.operators.percentiles import exact_percentiles, value_bucket

FINITE = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(FINITE, min_size=1, max_size=300))
def test_two_decimal_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, fixed, short in df.select("x", fixed2(df.x), shortest2(df.x)).collect():
        assert fixed == "%.2f" % x
        assert short == repr(round(x, 2)) or abs(x) >= 1e16


@SLOW
@given(st.lists(st.floats(allow_nan=False), min_size=2, max_size=300))
def test_value_buckets_never_decrease(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = sorted(df.select("x", value_bucket(df.x).alias("b")).collect(), key=lambda r: r[0])
    buckets = [r[1] for r in rows]
    assert buckets == sorted(buckets)


@SLOW
@given(st.dictionaries(st.sampled_from(["a", "b", "c", None]),
                       st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                                min_size=1, max_size=60),
                       min_size=1, max_size=4))
def test_exact_percentiles_match_numpy(spark, groups):
    rows = [(k, v) for k, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", count_name="n").collect()}
    for key, values in groups.items():
        present = np.array([v for v in values if v is not None])
        if not len(present):
            assert key not in got
            continue
        want = np.percentile(present, [50, 95, 99])
        for name, w in zip(("p50", "p95", "p99"), want):
            assert math.isclose(got[key][name], w, rel_tol=1e-9, abs_tol=1e-9)
