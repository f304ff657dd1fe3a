"""Results do not depend on the session time zone.

Zone-less transaction times are taken as written and arrival windows are
aligned to the epoch, so a session in a zone with a half-hour offset must
return exactly what a UTC session returns.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ledgerflow.plans import events as evq
from ledgerflow.plans import transactions as tx
from tests.conftest import assert_same_rows

QUERIES = [tx.timestamp_to_micros, tx.user_feature_as_of, tx.category_daily_volume, tx.late_transaction_rows,
           tx.running_avg, evq.window_throughput, evq.per_second_throughput, evq.hourly_event_metrics]


def as_instants(df):
    """Instants as epoch microseconds, since their text form follows the session zone."""
    return df.select(*[F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
                       for f in df.schema.fields])


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_another_session_zone(spark, small_dir, query):
    key = "spark.sql.session.timeZone"
    original = spark.conf.get(key)
    in_utc = as_instants(query(spark, small_dir)).toPandas()
    spark.conf.set(key, "Asia/Kolkata")
    try:
        elsewhere = as_instants(query(spark, small_dir))
        assert_same_rows(elsewhere, in_utc)
    finally:
        spark.conf.set(key, original)
