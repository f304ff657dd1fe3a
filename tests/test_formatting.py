"""Two-decimal report numbers are rounded from the exact binary value."""

from __future__ import annotations

import random

from ledgerflow.functions.formatting import fixed2, shortest2


def test_fixed_and_shortest_two_decimals_match_python(spark):
    rng = random.Random(3)
    values = [0.125, 0.375, 2.675, 1.005, 0.005, 0.015, 1234.5, 100.0, 7780.8, 0.0, 12843.7295,
              -0.125, -2.675, 1e-9, 0.1 + 0.2, 5e13 + 0.125]
    values += [rng.uniform(0, 1000) for _ in range(2000)]
    values += [round(rng.uniform(0, 100), 3) for _ in range(2000)]
    values += [rng.randrange(0, 100000) / 8 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", fixed2(df.x).alias("f"), shortest2(df.x).alias("s")).collect()
    for x, f, s in rows:
        assert f == "%.2f" % x, x
        assert s == repr(round(x, 2)), x
