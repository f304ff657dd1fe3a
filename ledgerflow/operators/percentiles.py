"""Exact and approximate percentiles per group.

Exact percentiles use linear interpolation between order statistics: with a
group's ``n`` non-null values sorted as ``x_0 .. x_{n-1}`` the p-percentile
sits at ``h = (n - 1) p`` and equals ``x_floor(h) + (h - floor(h)) *
(x_floor(h)+1 - x_floor(h))``, the rule NumPy uses by default.

:func:`exact_percentiles` selects the order statistics with distributed
aggregations and never gathers a group in one task, so a group holding a
third of a 100 TB table is still spread over the cluster.  Use it for groups
whose size grows with the data (categories, runs, types, hours).  A group
that is bounded by construction, such as one five-second window of one
connection, can instead keep its values as a sorted list
(:func:`ledgerflow.operators.windows.interpolate_sorted`).

:func:`approx_percentiles` is ``percentile_approx``, a mergeable sketch with
bounded memory per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.keys import join_null_safe

DEFAULT_PERCENTILES = (0.5, 0.95, 0.99)
DEFAULT_NAMES = ("p50", "p95", "p99")

#: Sub-buckets per power of two in the value bucketing used to split groups.
_BUCKETS_PER_OCTAVE = 128
#: Shifts the log-scale bucket numbers of positive values above zero.
_BUCKET_OFFSET = 1100 * _BUCKETS_PER_OCTAVE
_BUCKET_TOP = 4000 * _BUCKETS_PER_OCTAVE


def value_bucket(x: Column) -> Column:
    """A bucket number that never decreases as ``x`` grows.

    Buckets are log-scale (128 per power of two), so every bucket covers a
    value range about 0.5% wide whatever the magnitude, and a group has at
    most a few thousand non-empty buckets for real data.  Zero is bucket 0,
    negative values mirror positive ones, infinities and NaN sit at the ends
    in Spark's sort order.
    """
    ax = F.abs(x)
    mag = F.lit(1) + F.floor(F.log2(ax) * F.lit(float(_BUCKETS_PER_OCTAVE))) + F.lit(_BUCKET_OFFSET)
    return (F.when(F.isnan(x), F.lit(_BUCKET_TOP + 1))
            .when(x == F.lit(float("inf")), F.lit(_BUCKET_TOP))
            .when(x == F.lit(float("-inf")), F.lit(-_BUCKET_TOP))
            .when(x > 0, mag)
            .when(x < 0, -mag)
            .otherwise(F.lit(0)).cast("bigint"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      percentiles: Sequence[float] = DEFAULT_PERCENTILES,
                      names: Sequence[str] = DEFAULT_NAMES,
                      count_name: str | None = None) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-null value: the keys,
    optionally the non-null count as ``count_name``, and one double column per
    percentile.  NULL keys form a group of their own.

    The order statistics are found without sorting any group in one place:

    1. identical values are counted per group (partial aggregation collapses
       repeats before the shuffle);
    2. the counts are summed per log-scale value bucket, and a running total
       over the (few thousand at most) buckets of a group locates the bucket
       that holds each wanted rank;
    3. only the distinct values of those buckets are ranked, and the two
       neighbouring order statistics of each percentile are interpolated.
    """
    keys = list(keys)
    if len(percentiles) != len(names):
        raise ValueError("percentiles and names differ in length")
    for p in percentiles:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"percentile {p} is outside [0, 1]")

    x = F.col("_x")
    counted = (df.select(*keys, F.col(value).cast("double").alias("_x"))
               .where(x.isNotNull())
               .groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
               .withColumn("_b", value_bucket(x)))

    per_group = Window.partitionBy(*keys)
    before = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
               .withColumn("_n", F.sum("_bc").over(per_group))
               .withColumn("_before", F.coalesce(F.sum("_bc").over(before), F.lit(0))))

    # The two order statistics around each percentile, as 0-based ranks.
    n = F.col("_n")
    wanted = []
    for i, p in enumerate(percentiles):
        h = (n - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(h).cast("bigint")
        hi = F.least(lo + F.lit(1), n - F.lit(1))
        frac = h - lo.cast("double")
        wanted.append(F.struct(F.lit(i).alias("i"), F.lit(0).alias("side"), lo.alias("r"), frac.alias("frac")))
        wanted.append(F.struct(F.lit(i).alias("i"), F.lit(1).alias("side"), hi.alias("r"), frac.alias("frac")))
    bc, start = F.col("_bc"), F.col("_before")
    targets = (buckets
               .select(*keys, "_b", "_before", "_n",
                       F.explode(F.filter(F.array(*wanted),
                                          lambda t: (t["r"] >= start) & (t["r"] < start + bc))).alias("_t")))

    hot = targets.select(*keys, "_b").distinct()
    candidates = join_null_safe(counted, hot, keys + ["_b"], "left_semi")
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    candidates = candidates.withColumn("_cum", F.sum("_c").over(in_bucket))

    hits = join_null_safe(candidates, targets, keys + ["_b"], "inner")
    first_rank = F.col("_before") + F.col("_cum") - F.col("_c")
    last_rank = F.col("_before") + F.col("_cum")
    hits = hits.where((F.col("_t.r") >= first_rank) & (F.col("_t.r") < last_rank))

    aggs = [F.first("_n").alias("_n")]
    for i in range(len(percentiles)):
        aggs.append(F.max(F.when((F.col("_t.i") == i) & (F.col("_t.side") == 0), x)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("_t.i") == i) & (F.col("_t.side") == 1), x)).alias(f"_hi{i}"))
        aggs.append(F.max(F.when(F.col("_t.i") == i, F.col("_t.frac"))).alias(f"_f{i}"))
    picked = hits.groupBy(*keys).agg(*aggs)

    out = [F.col(k) for k in keys]
    if count_name:
        out.append(F.col("_n").alias(count_name))
    for i, name in enumerate(names):
        lo_v, hi_v, frac_v = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        out.append(F.when(frac_v == 0, lo_v).otherwise(lo_v + frac_v * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       percentiles: Sequence[float] = DEFAULT_PERCENTILES,
                       names: Sequence[str] = DEFAULT_NAMES,
                       accuracy: int = 10000, count_name: str | None = "n") -> DataFrame:
    """Approximate percentiles per group with a mergeable sketch.

    Each result is one of the group's values, and its rank is within
    ``n / accuracy`` of the exact rank.  The sketch is merged map-side, so
    memory per group is bounded by ``accuracy`` and not by the group size.
    """
    arr = F.percentile_approx(F.col(value).cast("double"), list(percentiles), accuracy)
    aggs = [arr.alias("_p")]
    if count_name:
        aggs.append(F.count(F.col(value)).alias(count_name))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if count_name:
        cols.append(F.col(count_name))
    cols += [F.element_at("_p", i + 1).alias(name) for i, name in enumerate(names)]
    return grouped.select(*cols)
