"""Distributed exact percentiles against NumPy, and approximate ones within their rank bounds."""

from __future__ import annotations

import math
import random

import numpy as np

from ledgerflow.operators.percentiles import approx_percentiles, exact_percentiles


def _data():
    rng = random.Random(11)
    rows = []
    sizes = {None: 9, "hot": 6000, "one": 1, "two": 2, "dups": 500, "neg": 40}
    for key, n in sizes.items():
        for _ in range(n):
            if key == "dups":
                v = rng.choice([1.0, 1.0, 2.0, 3.5])
            elif key == "neg":
                v = rng.uniform(-1e6, 1e6)
            else:
                v = rng.choice([round(rng.expovariate(1 / 50), 2), 0.0, -0.5, 1e7, None])
            rows.append((key, v))
    rows.append(("empty", None))
    return rows


def test_exact_percentiles_match_numpy(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", count_name="n").collect()}
    for key in {k for k, _ in rows}:
        vals = np.array([v for k, v in rows if k == key and v is not None])
        if not len(vals):
            assert key not in got
            continue
        want = np.percentile(vals, [50, 95, 99])
        r = got[key]
        assert r["n"] == len(vals)
        for name, w in zip(("p50", "p95", "p99"), want):
            assert math.isclose(r[name], w, rel_tol=1e-12, abs_tol=1e-12), (key, name, r[name], w)


def test_approx_percentiles_stay_within_rank_bounds(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in approx_percentiles(df, ["k"], "v", count_name="n").collect()}
    for key in {k for k, _ in rows}:
        vals = sorted(v for k, v in rows if k == key and v is not None)
        r = got[key]
        assert r["n"] == len(vals)
        if not vals:
            assert r["p50"] is None
            continue

        def q(p):
            return vals[min(max(math.ceil(p * len(vals)), 1), len(vals)) - 1]

        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert q(p - 0.01) <= r[name] <= q(min(p + 0.01, 1.0)), (key, name)
            assert r[name] in vals
