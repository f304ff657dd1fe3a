"""Reference SQL, in DuckDB's dialect, stating what the batch queries return.

Each constant is a complete query over tables named ``transactions``,
``event_lines`` and ``load_runs``.  The tests run them with DuckDB over the
same Parquet files and compare the results with the Spark queries, which
gives every query an independent statement of its result.
"""

# Lines that decode into valid events, with the decoded fields.  A line is
# blank when every character is Python white space (Unicode separators, the
# ASCII controls \t \n \v \f \r, U+001C-U+001F and U+0085).
DECODED_LINES_CTE = r"""
decoded AS (
  SELECT line_no, run_id, arrival_ts, line,
    CASE
      WHEN regexp_full_match(line, '[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]*') THEN 'blank'
      WHEN NOT json_valid(line) THEN 'not_json'
      WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(line, '$.timestamp') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT'), true) THEN 'bad_timestamp'
      WHEN json_type(line, '$.type') IS NULL THEN 'missing_type'
      WHEN json_type(line, '$.type') = 'VARCHAR' AND line ->> '$.type' = 'purchase'
           AND coalesce(json_type(line, '$.amount') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT'), true) THEN 'bad_amount'
      ELSE 'valid'
    END AS line_status
  FROM event_lines
),
events AS (
  SELECT line_no, run_id, arrival_ts, line,
    CASE WHEN json_type(line, '$.event_id') IN ('UBIGINT', 'BIGINT') THEN try_cast(line ->> '$.event_id' AS BIGINT) END AS event_id,
    CAST(round_even(CAST(line ->> '$.timestamp' AS DOUBLE) * 1000000.0, 0) AS BIGINT) AS event_us,
    CASE WHEN json_type(line, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(line ->> '$.amount' AS DOUBLE) END AS amount,
    line ->> '$.type' AS type,
    epoch_us(arrival_ts) AS arrival_us
  FROM decoded WHERE line_status = 'valid'
),
timed AS (
  SELECT *, (arrival_us - event_us) / 1000.0 AS latency_ms,
         make_timestamptz(arrival_us - arrival_us % 5000000) AS window_start
  FROM events
)
"""

WITH_EVENTS = "WITH " + DECODED_LINES_CTE

LINES_WITHOUT_BLANKS_SQL = r"""
SELECT line_no, run_id, arrival_ts, line FROM event_lines
WHERE NOT regexp_full_match(line, '[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]*')
"""

DECODED_EVENTS_SQL = WITH_EVENTS + """
SELECT line_no, run_id, arrival_ts, event_id, event_us, amount, type FROM events
"""

QUARANTINED_LINES_SQL = WITH_EVENTS + """
SELECT line_no, run_id, arrival_ts, line, line_status AS reason FROM decoded
WHERE line_status NOT IN ('blank', 'valid')
"""

QUARANTINE_REASONS_PER_RUN_SQL = WITH_EVENTS + """
SELECT run_id, line_status AS reason, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM decoded WHERE line_status NOT IN ('blank', 'valid') GROUP BY ALL
"""

LINE_QUALITY_PER_RUN_SQL = WITH_EVENTS + """
SELECT run_id, count(*) AS total_lines,
       count(*) FILTER (WHERE line_status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE line_status NOT IN ('blank', 'valid')) AS bad_lines,
       count(*) FILTER (WHERE line_status = 'valid') AS valid_events,
       count(*) FILTER (WHERE CASE WHEN line_status = 'valid'
                                   THEN json_type(line, '$.type') = 'VARCHAR' AND line ->> '$.type' = 'purchase'
                                   ELSE false END) AS purchases
FROM decoded GROUP BY run_id
"""

EVENT_LATENCIES_SQL = WITH_EVENTS + """
SELECT line_no, run_id, arrival_ts, event_us, latency_ms FROM timed
"""

PURCHASE_EVENTS_SQL = WITH_EVENTS + """
SELECT line_no, run_id, arrival_ts, event_id, event_us, amount, type FROM events WHERE type = 'purchase'
"""

WINDOW_THROUGHPUT_SQL = WITH_EVENTS + """
SELECT run_id, window_start, count(*) AS event_count, count(*) / 5.0 AS throughput
FROM timed GROUP BY run_id, window_start
"""

WINDOW_PURCHASE_VOLUME_SQL = WITH_EVENTS + """
SELECT run_id, window_start, sum(amount) FILTER (WHERE type = 'purchase') AS total_purchase_volume
FROM timed GROUP BY run_id, window_start
"""

WINDOW_LATENCY_PERCENTILES_SQL = WITH_EVENTS + """
SELECT run_id, window_start,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM timed GROUP BY run_id, window_start
"""

WINDOW_METRICS_SQL = WITH_EVENTS + """
SELECT run_id, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       count(*) AS event_count, count(*) / 5.0 AS throughput,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       sum(amount) FILTER (WHERE type = 'purchase') AS total_purchase_volume
FROM timed GROUP BY run_id, window_start
"""

WINDOW_METRICS_NO_END_SQL = WITH_EVENTS + """
SELECT run_id, window_start, count(*) AS event_count, count(*) / 5.0 AS throughput,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       sum(amount) FILTER (WHERE type = 'purchase') AS total_purchase_volume
FROM timed GROUP BY run_id, window_start
"""

PEAK_WINDOW_PER_RUN_SQL = WITH_EVENTS + """
, per_window AS (SELECT run_id, window_start, count(*) AS event_count FROM timed GROUP BY ALL)
SELECT run_id, arg_min(window_start, (-event_count, window_start)) AS window_start,
       max(event_count) AS event_count, max(event_count) / 5.0 AS throughput
FROM per_window GROUP BY run_id
"""

HOURLY_EVENT_METRICS_SQL = WITH_EVENTS + """
SELECT make_timestamptz(arrival_us - arrival_us % 3600000000) AS window_start,
       count(*) AS event_count, count(*) / 3600.0 AS throughput,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       sum(amount) FILTER (WHERE type = 'purchase') AS total_purchase_volume
FROM timed GROUP BY 1
"""

LINES_PER_SECOND_SQL = WITH_EVENTS + """
SELECT run_id, date_trunc('second', arrival_ts) AS arrival_second, count(*) AS lines,
       count(*) FILTER (WHERE line_status = 'valid') AS valid_events
FROM decoded GROUP BY ALL
"""

PURCHASE_VOLUME_PER_RUN_SQL = WITH_EVENTS + """
SELECT run_id, count(*) FILTER (WHERE type = 'purchase') AS purchases,
       sum(amount) FILTER (WHERE type = 'purchase') AS total_purchase_volume
FROM events GROUP BY run_id
"""

CLOCK_SKEW_PER_RUN_SQL = WITH_EVENTS + """
SELECT run_id, count(*) AS valid_events, count(*) FILTER (WHERE latency_ms < 0) AS negative_events,
       min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms
FROM timed GROUP BY run_id
"""

LATE_EVENTS_SQL = WITH_EVENTS + """
SELECT line_no, run_id, arrival_ts, event_us, latency_ms FROM timed WHERE latency_ms > 5000.0
"""

REPLAYED_EVENTS_PER_RUN_SQL = WITH_EVENTS + """
, per_run AS (
  SELECT run_id, count(*) AS valid_rows, count(DISTINCT line_no) AS distinct_lines,
         count(DISTINCT (event_id, event_us, amount, type)) AS distinct_events
  FROM events GROUP BY run_id)
SELECT run_id, valid_rows, distinct_lines, distinct_events,
       valid_rows - distinct_lines AS landing_repeats, distinct_lines - distinct_events AS replays
FROM per_run
"""

DEDUPLICATED_WINDOW_METRICS_SQL = WITH_EVENTS + """
, firsts AS (
  SELECT run_id, event_id, event_us, amount, type, min(arrival_us) AS arrival_us
  FROM events GROUP BY run_id, event_id, event_us, amount, type),
ft AS (
  SELECT *, (arrival_us - event_us) / 1000.0 AS latency_ms,
         make_timestamptz(arrival_us - arrival_us % 5000000) AS window_start FROM firsts)
SELECT run_id, window_start, count(*) AS event_count, count(*) / 5.0 AS throughput,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       sum(amount) FILTER (WHERE type = 'purchase') AS total_purchase_volume
FROM ft GROUP BY run_id, window_start
"""

LATENCY_PERCENTILES_BY_TYPE_SQL = WITH_EVENTS + """
SELECT run_id, type, count(*) AS event_count,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM timed GROUP BY run_id, type
"""

LOAD_RUN_REPORT_SQL = WITH_EVENTS + """
, per_run AS (
  SELECT run_id, count(*) AS valid_events, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
         (max(arrival_us) - min(arrival_us)) / 1e6 AS span,
         quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
         quantile_cont(latency_ms, 0.99) AS p99_ms
  FROM timed GROUP BY run_id)
SELECT r.run_id, r.target_rate, r.status, coalesce(p.valid_events, 0) AS valid_events,
       p.first_arrival, p.last_arrival,
       CASE WHEN p.span > 0 THEN p.valid_events / p.span END AS achieved_rate,
       p.p50_ms, p.p95_ms, p.p99_ms
FROM load_runs r LEFT JOIN per_run p USING (run_id)
"""

LOAD_LEVEL_REPORT_SQL = WITH_EVENTS + """
, levels AS (
  SELECT target_rate, count(*) AS runs, count(*) FILTER (WHERE status = 'crashed') AS crashed_runs
  FROM load_runs GROUP BY target_rate),
lev_events AS (SELECT t.*, r.target_rate FROM timed t JOIN load_runs r USING (run_id)),
pct AS (
  SELECT target_rate, count(*) AS valid_events,
         quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
         quantile_cont(latency_ms, 0.99) AS p99_ms
  FROM lev_events GROUP BY target_rate),
peaks AS (
  SELECT target_rate, max(n) / 5.0 AS peak_throughput
  FROM (SELECT target_rate, run_id, window_start, count(*) AS n FROM lev_events GROUP BY ALL) GROUP BY target_rate)
SELECT l.target_rate, l.runs, l.crashed_runs, coalesce(p.valid_events, 0) AS valid_events,
       p.p50_ms, p.p95_ms, p.p99_ms, k.peak_throughput
FROM levels l LEFT JOIN pct p USING (target_rate) LEFT JOIN peaks k USING (target_rate)
"""

# ---------------------------------------------------------------- transactions

LOG_AMOUNT_SQL = """
SELECT txn_id, user_id, transaction_amount,
       CASE WHEN transaction_amount > -1 THEN ln(1 + transaction_amount) END AS log_transaction
FROM transactions
"""

def _cumulative_totals_cte(source: str) -> str:
    return f"""
WITH tx AS ({source}),
per_ts AS (
  SELECT user_id, event_timestamp, count(transaction_amount) AS c, sum(transaction_amount) AS s
  FROM tx GROUP BY user_id, event_timestamp),
cum AS (
  SELECT user_id, event_timestamp,
         sum(c) OVER w AS cum_count, sum(s) OVER w AS cum_sum
  FROM per_ts WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING)),
avgs AS (SELECT user_id, event_timestamp, CASE WHEN cum_count > 0 THEN cum_sum / cum_count END AS rolling_avg_amount FROM cum)
"""


CUMULATIVE_TOTALS_CTE = _cumulative_totals_cte("SELECT * FROM transactions")
DEDUPLICATED_TOTALS_CTE = _cumulative_totals_cte("SELECT DISTINCT ON (txn_id) * FROM transactions")

RUNNING_AVERAGE_SQL = CUMULATIVE_TOTALS_CTE + """
SELECT t.txn_id, t.user_id, t.event_timestamp, t.transaction_amount, a.rolling_avg_amount
FROM tx t JOIN avgs a ON t.user_id IS NOT DISTINCT FROM a.user_id AND t.event_timestamp = a.event_timestamp
"""

DEVIATION_FROM_RUNNING_AVERAGE_SQL = CUMULATIVE_TOTALS_CTE + """
SELECT t.txn_id, t.user_id, t.event_timestamp, t.transaction_amount,
       t.transaction_amount - a.rolling_avg_amount AS amount_diff_from_avg
FROM tx t JOIN avgs a ON t.user_id IS NOT DISTINCT FROM a.user_id AND t.event_timestamp = a.event_timestamp
"""

FEATURE_TABLE_SQL = CUMULATIVE_TOTALS_CTE + """
SELECT t.*, CASE WHEN t.transaction_amount > -1 THEN ln(1 + t.transaction_amount) END AS log_transaction,
       a.rolling_avg_amount, t.transaction_amount - a.rolling_avg_amount AS amount_diff_from_avg
FROM tx t JOIN avgs a ON t.user_id IS NOT DISTINCT FROM a.user_id AND t.event_timestamp = a.event_timestamp
"""

DEDUPLICATED_FEATURE_TABLE_SQL = DEDUPLICATED_TOTALS_CTE + """
SELECT t.*, CASE WHEN t.transaction_amount > -1 THEN ln(1 + t.transaction_amount) END AS log_transaction,
       a.rolling_avg_amount, t.transaction_amount - a.rolling_avg_amount AS amount_diff_from_avg
FROM tx t JOIN avgs a ON t.user_id IS NOT DISTINCT FROM a.user_id AND t.event_timestamp = a.event_timestamp
"""

CATEGORY_SUMMARY_SQL = """
SELECT category_code, count(user_id) AS total_transactions, sum(transaction_amount) AS total_volume
FROM transactions GROUP BY category_code
"""

VALIDATION_REASONS_SQL = """
SELECT txn_id, source_file,
  CASE WHEN user_id IS NULL THEN 'null_user'
       WHEN transaction_amount IS NULL THEN 'null_amount'
       WHEN transaction_amount < 0 THEN 'negative_amount'
       WHEN category_code IS NULL OR category_code NOT IN ('A', 'B', 'C', 'D') THEN 'bad_category'
  END AS reject_reason
FROM transactions
"""

DISTINCT_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (txn_id) * FROM transactions
"""

USER_TOTALS_SQL = """
SELECT user_id, count(*) AS txn_count, count(transaction_amount) AS amount_count,
       sum(transaction_amount) AS amount_sum, sum(transaction_amount) / count(transaction_amount) AS avg_amount,
       max(event_timestamp) AS last_event_timestamp
FROM transactions WHERE user_id IS NOT NULL GROUP BY user_id
"""

ALL_TRANSACTIONS_SQL = """
SELECT * FROM transactions
"""

USER_PROFILE_SQL = """
SELECT user_id, count(*) AS txn_count, count(transaction_amount) AS amount_count,
       sum(transaction_amount) AS total_amount, avg(transaction_amount) AS avg_amount,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount,
       min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM transactions GROUP BY user_id
"""

TOP_USERS_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, user_id) AS INTEGER) AS rank, user_id, txn_count,
       txn_count / (SELECT count(*) FROM transactions) AS share
FROM (SELECT user_id, count(*) AS txn_count FROM transactions WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY txn_count DESC, user_id LIMIT 10
"""

CATEGORY_DAILY_VOLUME_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day, category_code, count(*) AS txn_count,
       sum(transaction_amount) AS total_volume
FROM transactions GROUP BY ALL
"""

DAILY_USER_ACTIVITY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS txn_count, count(DISTINCT user_id) AS active_users,
       sum(transaction_amount) AS total_volume
FROM transactions GROUP BY 1
"""

USER_CATEGORY_MIX_SQL = """
SELECT user_id,
       count(*) FILTER (WHERE category_code = 'A') AS count_a,
       count(*) FILTER (WHERE category_code = 'B') AS count_b,
       count(*) FILTER (WHERE category_code = 'C') AS count_c,
       count(*) FILTER (WHERE category_code = 'D') AS count_d,
       count(*) FILTER (WHERE category_code IS NULL OR category_code NOT IN ('A', 'B', 'C', 'D')) AS count_other
FROM transactions WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_FEATURES_AS_OF_SQL = """
SELECT user_id, count(*) AS txn_count, avg(transaction_amount) AS avg_amount,
       max(event_timestamp) AS last_event_timestamp
FROM transactions
WHERE user_id IS NOT NULL AND event_timestamp <= TIMESTAMP '2024-01-15 00:00:00'
GROUP BY user_id
"""

TIMESTAMP_TIES_SQL = """
SELECT user_id, event_timestamp, count(*) AS row_count, count(DISTINCT txn_id) AS distinct_txns
FROM transactions WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ROWS_SQL = """
WITH files AS (
  SELECT source_file, CAST(regexp_extract(source_file, '_(\\d+)\\.parquet$', 1) AS BIGINT) AS num,
         max(event_timestamp) AS file_max
  FROM transactions GROUP BY source_file),
prior AS (
  SELECT source_file, max(file_max) OVER (ORDER BY num, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM files)
SELECT t.txn_id, t.source_file, t.event_timestamp, p.prior_max_ts,
       CAST(date_diff('second', t.event_timestamp, p.prior_max_ts) AS BIGINT) AS late_seconds
FROM transactions t JOIN prior p USING (source_file)
WHERE t.event_timestamp < p.prior_max_ts
"""

ROUNDED_AMOUNTS_SQL = """
SELECT txn_id, transaction_amount, round_even(transaction_amount * 100.0, 0) / 100.0 AS rounded_amount
FROM transactions
"""

NANOSECOND_ROUND_TRIP_SQL = """
SELECT txn_id, epoch_us(event_timestamp) * 1000 + txn_id % 1000 AS ts_ns, event_timestamp AS event_timestamp_us
FROM transactions
"""

LANDING_FILE_STATS_SQL = """
SELECT source_file, count(*) AS row_count, count(DISTINCT txn_id) AS distinct_txns,
       count(*) - count(DISTINCT txn_id) AS repeated_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows,
       min(event_timestamp) AS min_ts, max(event_timestamp) AS max_ts
FROM transactions GROUP BY source_file
"""

AMOUNT_PERCENTILES_BY_CATEGORY_SQL = """
SELECT category_code, count(transaction_amount) AS n_amounts,
       quantile_cont(transaction_amount, 0.5) AS p50, quantile_cont(transaction_amount, 0.95) AS p95,
       quantile_cont(transaction_amount, 0.99) AS p99
FROM transactions GROUP BY category_code
"""

HOURLY_TRANSACTION_WINDOWS_SQL = """
SELECT date_trunc('hour', event_timestamp) AS window_start, count(*) AS txn_count,
       sum(transaction_amount) AS total_volume, max(transaction_amount) AS max_amount
FROM transactions GROUP BY 1
"""

ALL_EVENT_LINES_SQL = """
SELECT * FROM event_lines
"""

SORTED_CATEGORY_SUMMARY_SQL = CATEGORY_SUMMARY_SQL + """
ORDER BY category_code NULLS FIRST
"""
