"""A forecast of each user's spending over the days to come."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.user_days import user_days
from ledgerflow.session import stored


def _size(amount: Column) -> Column:
    """Logarithm of an amount; refunds beyond the spending count as nothing spent."""
    return F.log1p(F.greatest(amount, F.lit(0.0)))


def forecast_spending(tx: DataFrame, day: dt.date, span: int = 7) -> DataFrame:
    """``user_id``, ``spent``, ``spent_next`` and ``predicted_next`` for all users known before ``day``.

    A linear model on logarithms learns from every user and each of the last ``span`` + 1 days
    whose following ``span`` days had ended by ``day``, so nothing from ``day`` on reaches a
    forecast.  Its loss is Huber's, so that single huge amounts hardly move it.  With nothing
    to learn from, the forecast is what was spent last.
    """
    learned_from = [day - dt.timedelta(days=span + k) for k in range(span + 1)]
    usual = F.lit(float(span)) / F.greatest("days_known", F.lit(span))
    seen = user_days(tx, [*learned_from, day], span).select(
        "user_id", "day", "spent", "spent_next", _size(F.col("spent")).alias("last"), _size(F.col("spent_before") * usual).alias("usual"),
        F.log1p(F.col("txn_count").cast("double")).alias("last_count"), F.log1p(F.col("txns_before") * usual).alias("usual_count"))
    features = VectorAssembler(inputCols=["last", "usual", "last_count", "usual_count"], outputCol="features")
    rows = stored(seen, "user_weeks")
    known, asked = rows.where(F.col("day") < F.lit(day)), rows.where(F.col("day") == F.lit(day))
    if known.isEmpty():
        return asked.select("user_id", "spent", "spent_next", F.col("spent").alias("predicted_next"))
    model = LinearRegression(loss="huber", regParam=0.001, labelCol="size", predictionCol="size_next").fit(
        features.transform(known.withColumn("size", _size(F.col("spent_next")))))
    return model.transform(features.transform(asked)).select("user_id", "spent", "spent_next", F.expm1("size_next").alias("predicted_next"))
