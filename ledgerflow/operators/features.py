"""Per-transaction features: log amount, cumulative user average, deviation.

The cumulative average of a user at time ``t`` is the mean of the user's
non-null amounts at or before ``t``.  Rows of one user at the same time are
peers and share one value (SQL's default ``RANGE`` frame), repeated rows
count as often as they occur, and NULL users form one group.

A window partitioned by user alone would send every row of a user to one
task, so one very active user would serialise the job.  The average is
therefore computed as a two-level prefix sum:

1. every user's history is cut into time blocks (a day by default), and each
   ``(user, block)`` is summed with a partial aggregate.  A running total over a
   user's blocks gives every block its starting offset;
2. each offset becomes a header row of its block, with a NULL time so that
   it sorts first.  Rows and headers are range-partitioned once on
   ``(user, block)``, and a ``RANGE`` window inside each block adds the
   header to the running count and sum up to each row's time, peers
   included.  No join is needed, and an active user's blocks spread over many
   tasks.  Shorter blocks spread them further and add more headers.

The range partitioning on ``(user, block)`` also orders the output by user
and time, so a sorted write needs no further shuffle (see
:func:`features_in_user_time_order`).  NULL users map to the smallest
user key plus a flag, so they come first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the time blocks that each user's history is cut into.
DEFAULT_BLOCK = "DAY"
#: User key of the NULL user, below every real id so that NULL users sort first.
_NULL_USER = -(2 ** 63)
_EPOCH_NTZ = "1970-01-01 00:00:00"

_KEYS = ["_uk", "_un", "_blk"]


def log_amount(amount: Column) -> Column:
    """``ln(1 + amount)``; NULL for a NULL amount or one at or below -1."""
    return F.when(amount > F.lit(-1.0), F.log1p(amount))


def with_log_feature(df: DataFrame, amount: str = "transaction_amount",
                     out: str = "log_transaction") -> DataFrame:
    """Append the log feature, keeping every column and row."""
    return df.withColumn(out, log_amount(F.col(amount)))


def _keyed_totals(df: DataFrame, user: str, ts: str, amounts: Sequence[Column], block: str) -> DataFrame:
    """Rows with running totals ``_cc0``/``_cs0``, ... of each of ``amounts``, range-partitioned
    and sorted by ``(_uk, _un, _blk, ts)``; the helper key columns are kept.

    What a row adds to the totals is computed after the shuffle, which so moves little more than the rows."""
    keyed = df.select("*", F.coalesce(F.col(user), F.lit(_NULL_USER)).alias("_uk"), F.col(user).isNull().alias("_un"))
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    keyed = keyed.withColumn("_blk", F.timestamp_diff(block, epoch, F.col(ts).cast("timestamp_ntz")))

    sums = [part for i, amount in enumerate(amounts)
            for part in (F.count(amount).alias(f"_bc{i}"), F.sum(amount).alias(f"_bs{i}"))]
    totals = keyed.groupBy(*_KEYS).agg(*sums)
    earlier = Window.partitionBy("_uk", "_un").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [part for i in range(len(amounts))
               for part in (F.coalesce(F.sum(f"_bc{i}").over(earlier), F.lit(0)).alias(f"_wc{i}"),
                            F.sum(f"_bs{i}").over(earlier).alias(f"_wv{i}"))]
    headers = totals.select(*_KEYS, *offsets, F.lit(True).alias("_header"))

    rows = keyed.select("*", F.lit(False).alias("_header"))
    both = rows.unionByName(headers, allowMissingColumns=True).repartitionByRange(*_KEYS)
    header = F.col("_header")
    both = both.withColumns({name: F.when(header, F.col(name)).otherwise(own) for i, amount in enumerate(amounts)
                             for name, own in ((f"_wc{i}", amount.isNotNull().cast("bigint")), (f"_wv{i}", amount))})
    inside = Window.partitionBy(*_KEYS).orderBy(F.col(ts).asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = [part for i in range(len(amounts))
               for part in (F.sum(f"_wc{i}").over(inside).alias(f"_cc{i}"), F.sum(f"_wv{i}").over(inside).alias(f"_cs{i}"))]
    return both.select("*", *running).where(~F.col("_header"))


def with_running_totals(df: DataFrame, amounts: Sequence[str] | Mapping[str, Column], user: str = "user_id", ts: str = "event_timestamp",
                        block: str = DEFAULT_BLOCK) -> DataFrame:
    """Append ``<name>_count`` and ``<name>_sum`` for each column in ``amounts``: the user's
    non-null values up to and including each row's time (the sum is NULL while the count is 0).
    ``amounts`` may also map names to expressions over the row's columns.

    All columns share one shuffle.  Sums keep the column's kind, so decimals add up exactly.
    """
    values = [amounts[name] if isinstance(amounts, Mapping) else F.col(name) for name in amounts]
    running = _keyed_totals(df, user, ts, values, block)
    totals = [part for i, name in enumerate(amounts)
              for part in (F.col(f"_cc{i}").alias(f"{name}_count"),
                           F.when(F.col(f"_cc{i}") > 0, F.col(f"_cs{i}")).alias(f"{name}_sum"))]
    return running.select(*[F.col(c) for c in df.columns], *totals)


def with_cumulative_totals(df: DataFrame, user: str = "user_id", ts: str = "event_timestamp",
                           amount: str = "transaction_amount", block: str = DEFAULT_BLOCK) -> DataFrame:
    """Append ``cum_count`` and ``cum_sum``: the user's non-null amounts up to
    and including each row's time (``cum_sum`` NULL while ``cum_count`` is 0)."""
    totals = with_running_totals(df, [amount], user, ts, block)
    return totals.withColumnsRenamed({f"{amount}_count": "cum_count", f"{amount}_sum": "cum_sum"})


def cumulative_average(df: DataFrame, user: str = "user_id", ts: str = "event_timestamp",
                       amount: str = "transaction_amount", out: str = "rolling_avg_amount",
                       block: str = DEFAULT_BLOCK) -> DataFrame:
    """Append the user's cumulative mean amount up to and including each row's time."""
    totals = with_cumulative_totals(df, user, ts, amount, block)
    return totals.select(*[F.col(c) for c in df.columns],
                         (F.col("cum_sum") / F.col("cum_count")).alias(out))


def with_deviation(df: DataFrame, amount: str = "transaction_amount",
                   avg: str = "rolling_avg_amount", out: str = "amount_diff_from_avg") -> DataFrame:
    """Append ``amount - average``; NULL when either side is NULL."""
    return df.withColumn(out, F.col(amount) - F.col(avg))


def with_features(df: DataFrame) -> DataFrame:
    """All three feature columns, in the feature table's column order."""
    cols = df.columns
    out = with_deviation(with_log_feature(cumulative_average(df)))
    return out.select(*cols, "log_transaction", "rolling_avg_amount", "amount_diff_from_avg")


def features_in_user_time_order(df: DataFrame, block: str = DEFAULT_BLOCK) -> DataFrame:
    """The feature table ordered by user (NULL first) then time, ready for a sorted write.

    The order comes from the range partitioning and window sort that compute
    the averages, so Spark adds no second shuffle for it.
    """
    running = _keyed_totals(df, "user_id", "event_timestamp", [F.col("transaction_amount")], block)
    avg = F.when(F.col("_cc0") > 0, F.col("_cs0")) / F.col("_cc0")
    ordered = running.select("*", avg.alias("rolling_avg_amount")).orderBy(
        *_KEYS, F.col("event_timestamp").asc_nulls_first())
    out = with_deviation(with_log_feature(ordered))
    return out.select(*df.columns, "log_transaction", "rolling_avg_amount", "amount_diff_from_avg")


def in_billionths(amount: Column) -> Column:
    """``amount`` as a whole number of billionths, which adds up without rounding; NULL from 10^18 on."""
    return (amount.try_cast("decimal(27,9)") * F.lit(1_000_000_000)).cast("decimal(28,0)")


def deviation_extremes(tx: DataFrame) -> DataFrame:
    """Per user the rows with the largest deviation above (``side`` ``above``) and below the cumulative average.

    A side without a deviation has no row, nor have NULL users.  Ties go to the earliest
    time, then to the smallest ``txn_id``.  Deviations are compared as whole
    quadrillionths from exact sums, so rounding neither makes nor breaks a tie.
    """
    amount = F.col("transaction_amount")
    exact = tx.where(F.col("user_id").isNotNull()).withColumn("_exact", in_billionths(amount))
    totals = with_running_totals(exact, ["transaction_amount", "_exact"])
    # amount - sum / count, times count; the division then cuts off below a quadrillionth.
    above = (F.col("_exact") * F.col("_exact_count") - F.col("_exact_sum")).cast("decimal(31,0)") * F.lit(1_000_000)
    away = F.when(above >= 0, F.floor(above / F.col("_exact_count"))).otherwise(F.ceil(above / F.col("_exact_count")))
    priced = totals.select("user_id", "txn_id", "event_timestamp", "transaction_amount",
                           (F.col("transaction_amount_sum") / F.col("transaction_amount_count")).alias("rolling_avg_amount"), away.alias("away"))
    columns = ["txn_id", "event_timestamp", "transaction_amount", "rolling_avg_amount"]
    # The smallest of these is the furthest away, then the earliest, then the one with the smallest id.
    best = [F.min(F.when(way * F.col("away") > 0, F.struct((-way * F.col("away")).alias("order"), F.col("event_timestamp").alias("time"),
                                                          F.col("txn_id").alias("id"), F.struct(*columns).alias("row")))).alias(side)
            for side, way in (("above", F.lit(1)), ("below", F.lit(-1)))]
    sides = priced.where(F.col("away") != 0).groupBy("user_id").agg(*best).select("user_id", F.inline(F.array(
        *[F.struct(F.lit(side).alias("side"), F.col(f"{side}.row").alias("row")) for side in ("above", "below")]))).where("row is not null")
    return with_deviation(sides.select("user_id", "side", "row.*"))
