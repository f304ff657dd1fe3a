"""How far averages known when a file landed differ from those computed once later files are in.

A row is stale if a file that landed later brought an amount of its user from its own time or
before.  Landing times and transaction times mostly agree, so few rows are late and
only those are searched.  "Lands later and is not newer" is an order in two directions.  The
file numbers are therefore split by their binary digits: of two different numbers, the larger has
a 1 and the smaller a 0 at the first digit in which they differ.  For every digit, rows with a 0
ask and late rows with a 1 answer, within the numbers that agree in all digits before it.
Each late row thus reaches each row that it makes stale exactly once, without pairing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.features import in_billionths, with_running_totals
from ledgerflow.operators.keys import dealt_by_key, join_null_safe
from ledgerflow.operators.transactions import file_number
from ledgerflow.session import stored

_CELL = ["user_id", "event_timestamp", "file_number"]


def _with_disorder(cells: DataFrame) -> DataFrame:
    """Append ``stale`` (a later file holds an older amount) and ``late`` (an earlier file holds a newer row)."""
    files = cells.groupBy("user_id", "file_number").agg(
        F.min(F.when(F.col("amounts") > 0, F.col("event_timestamp"))).alias("oldest"), F.max("event_timestamp").alias("newest"))
    landed = Window.partitionBy("user_id").orderBy("file_number")
    around = files.select("user_id", "file_number", F.min("oldest").over(landed.rowsBetween(1, Window.unboundedFollowing)).alias("oldest_later"),
                          F.max("newest").over(landed.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_earlier"))
    return join_null_safe(cells, around, ["user_id", "file_number"]).select(
        *cells.columns, F.coalesce(F.col("oldest_later") <= F.col("event_timestamp"), F.lit(False)).alias("stale"),
        (F.coalesce(F.col("newest_earlier") >= F.col("event_timestamp"), F.lit(False)) & (F.col("amounts") > 0)).alias("late"))


def _added_later(cells: DataFrame, digits: int) -> DataFrame:
    """For each stale cell, how many amounts later files added at or before its time, and their sum."""
    digit = F.explode(F.sequence(F.lit(0), F.lit(digits - 1))).alias("digit")
    none = [F.lit(0).cast("long").alias("amounts"), F.lit(0).cast(cells.schema["total"].dataType).alias("total")]
    asking = cells.where("stale").select(*_CELL, *none, F.lit(True).alias("asks"), digit).where("getbit(file_number, digit) = 0")
    late = cells.where("late").select(*_CELL, "amounts", "total", F.lit(False).alias("asks"), digit).where("getbit(file_number, digit) = 1")
    met = asking.unionByName(late).withColumn("before", F.expr("shiftright(shiftright(file_number, digit), 1)")).withColumn(
        "day", F.unix_date(F.col("event_timestamp").cast("date")))

    # An active user's times are added up day by day, each starting from the days before it.
    group = ["user_id", "digit", "before"]
    earlier = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = met.groupBy(*group, "day").agg(F.sum("amounts").alias("amounts"), F.sum("total").alias("total")).select(
        *group, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("amounts", "total")])
    upto = Window.partitionBy(*group, "day").orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = met.select(*_CELL, "digit", "before", "day", "asks", *[F.sum(c).over(upto).alias(c) for c in ("amounts", "total")]).where("asks")
    added = join_null_safe(sums, starts, [*group, "day"])
    # A row asks once for each 0 among its digits, about half of them.
    return dealt_by_key(added, "user_id", "event_timestamp", of=cells, per_row=digits // 2 + 1).groupBy(*_CELL).agg(
        F.sum(F.col("amounts") + F.col("amounts_before")).alias("later_amounts"), F.sum(F.col("total") + F.col("total_before")).alias("later_total"))


def serving_skew(tx: DataFrame) -> DataFrame:
    """Per landing file its rows, its stale rows, and the mean and largest gap between their two averages.

    The final average of a row is the mean of its user's amounts at or before its time; the served
    one leaves out files that landed later.  NULL users are one user.  Rows whose file has no
    number take no part, nor do amounts of 10^18 and more.
    """
    exact = tx.select("user_id", "event_timestamp", file_number(F.col("source_file")).alias("file_number"),
                      in_billionths(F.col("transaction_amount")).alias("exact")).where("file_number is not null")
    # Most users have one row at a time, so grouping ahead of the shuffle would only hold all rows.
    cells = stored(dealt_by_key(exact, "user_id", "event_timestamp", of=tx).groupBy(*_CELL).agg(F.count(F.lit(1)).alias("n"), F.count("exact").alias("amounts"),
                                             F.coalesce(F.sum("exact"), F.lit(0)).alias("total")), "landed_amounts")
    files = cells.groupBy("file_number").agg(F.sum("n").alias("row_count"))
    last = cells.agg(F.max("file_number")).first()[0] or 0
    marked = stored(_with_disorder(cells), "landing_disorder")
    final = with_running_totals(marked, ["amounts", "total"]).where("stale")
    both = join_null_safe(final, _added_later(marked, max(1, last.bit_length())), _CELL)
    served = (F.col("total_sum") - F.col("later_total")).cast("double") / F.nullif(F.col("amounts_sum") - F.col("later_amounts"), F.lit(0))
    gap = F.abs(F.col("total_sum").cast("double") / F.col("amounts_sum") - served) / F.lit(1e9)
    gaps = both.select("file_number", "n", gap.alias("gap")).groupBy("file_number").agg(
        F.sum("n").alias("stale_rows"), (F.sum(F.col("gap") * F.col("n")) / F.sum(F.when(F.col("gap").isNotNull(), F.col("n")))).alias("mean_gap"),
        F.max("gap").alias("max_gap"))
    return files.join(gaps, "file_number", "left").select(
        "file_number", "row_count", F.coalesce("stale_rows", F.lit(0)).cast("long").alias("stale_rows"), "mean_gap", "max_gap")
