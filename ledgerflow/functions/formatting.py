"""Number formatting for human-readable window reports.

``format_string('%.2f')`` rounds the shortest decimal form of a double half
up, so 2.675 (stored as 2.67499999...) prints as 2.68.  The report instead
shows each number correctly rounded from its exact binary value, ties to
even, as C's ``printf`` does.  :func:`hundredths` finds that rounding with
Dekker's exact product: ``x * 100`` is split into the rounded product ``p``
and its exact rounding error ``e``, and the sign of ``e`` settles the cases
where ``p`` itself lands on a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 2^27 + 1, Veltkamp's constant for splitting a double into two halves.
_SPLITTER = 134217729.0
#: Above this magnitude the split could overflow and doubles are whole anyway.
_EXACT_LIMIT = 1e15


def hundredths(x: Column) -> Column:
    """``x * 100`` rounded to the nearest integer from its exact value, ties to even."""
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    r = F.rint(p)
    on_half = F.abs(p - r) == F.lit(0.5)
    exact = (F.when(on_half & (err > 0), F.ceil(p))
             .when(on_half & (err < 0), F.floor(p))
             .otherwise(r))
    return F.when(F.abs(x) < F.lit(_EXACT_LIMIT), exact).otherwise(r).cast("bigint")


def _digits(k: Column) -> tuple[Column, Column]:
    whole = (F.abs(k) / F.lit(100)).cast("bigint")
    frac = F.pmod(F.abs(k), F.lit(100))
    return whole.cast("string"), frac


def _sign(x: Column) -> Column:
    """``-`` for negative values, negative zero included (its text keeps the sign)."""
    return F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))


def fixed2(x: Column) -> Column:
    """Text of ``x`` with exactly two decimals, correctly rounded (like ``'%.2f'``)."""
    k = hundredths(x)
    whole, frac = _digits(k)
    sign = _sign(x)
    return F.concat(sign, whole, F.lit("."), F.lpad(frac.cast("string"), 2, "0"))


def shortest2(x: Column) -> Column:
    """Text of ``x`` rounded half-even to two decimals, written in the shortest
    form that reads back as that value (``123.4``, ``123.0``, ``0.05``)."""
    k = hundredths(x)
    whole, frac = _digits(k)
    sign = _sign(x)
    tail = F.when(F.pmod(frac, F.lit(10)) == 0, (frac / F.lit(10)).cast("bigint").cast("string")) \
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    return F.concat(sign, whole, F.lit("."), tail)


def window_report_text(throughput: Column, p50: Column, p95: Column, p99: Column,
                       purchase_volume: Column) -> Column:
    """The three-line report the stream consumer prints when a window closes."""
    state = (F.when(purchase_volume.isNull(), F.lit("{}"))
             .otherwise(F.concat(F.lit("{'total_purchase_volume': "), shortest2(purchase_volume), F.lit("}"))))
    return F.concat(F.lit("Throughput: "), fixed2(throughput), F.lit(" msg/s\n"),
                    F.lit("Latencies - p50: "), fixed2(p50), F.lit("ms | p95: "), fixed2(p95),
                    F.lit("ms | p99: "), fixed2(p99), F.lit("ms\n"),
                    F.lit("State: "), state)
