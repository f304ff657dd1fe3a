"""Declared schemas of the three landed tables and of the decoded events."""

from pyspark.sql import types as T

#: Landed transactions, the input of the feature job.
TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

#: Received stream lines, one row per line, as landed by the consumer.
EVENT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

#: One row per producer connection (load run).
LOAD_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("producer_host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("target_rate", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

#: Feature columns the feature job appends to every transaction.
FEATURE_COLUMNS = ["log_transaction", "rolling_avg_amount", "amount_diff_from_avg"]

FEATURES = T.StructType(TRANSACTIONS.fields + [
    T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS
])

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "event_lines": EVENT_LINES,
    "load_runs": LOAD_RUNS,
}
