"""DuckDB reference queries that compute each streaming job's expected sink contents from the full topics."""

from ledgerflow.operators import sql

_BOOKED = f"""(
    SELECT *, {sql.cents("withdrawal_amt")} AS withdrawn, {sql.cents("deposit_amt")} AS deposited
    FROM {sql.DECODED_TRANSACTIONS} WHERE account_no <> '' AND transaction_date > TIMESTAMP '1970-01-01')"""

_PRECEDING_OFFSETS_WINDOW = "PARTITION BY topic_partition ORDER BY topic_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_EVENTS = f"""(
    SELECT topic_partition, topic_offset, TRY_CAST({sql.field_integer("test_data")} AS INTEGER) AS test_data,
           {sql.field_time("event_timestamp")} AS event_timestamp
    FROM {sql.json_objects("event_messages")} WHERE (f['test_data'] IS NULL) = (test_data IS NULL))"""

TRANSACTION_SINK = f"SELECT {sql.SINK_COLUMNS} FROM {sql.DECODED_TRANSACTIONS}"

DISTINCT_TRANSACTIONS = (
    f"SELECT DISTINCT {sql.SINK_COLUMNS} FROM {sql.DECODED_TRANSACTIONS}"
)

EVENT_SINK = f"SELECT test_data, event_timestamp FROM {_EVENTS}"

STATEMENT_SINK = f"SELECT * EXCLUDE (appended_at, f) FROM {sql.VALID_STATEMENTS}"

LATEST_AMOUNTS = """
SELECT id, amount, write_seq FROM amount_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC) = 1"""

CLOSED_EVENT_WINDOWS = f"""
WITH events AS (
         SELECT *, max(event_timestamp) OVER ({_PRECEDING_OFFSETS_WINDOW}) - INTERVAL 15 SECOND AS watermark
         FROM {_EVENTS} WHERE event_timestamp IS NOT NULL),
     partitions AS (SELECT max(event_timestamp) AS latest FROM events GROUP BY topic_partition)
SELECT time_bucket(INTERVAL 10 SECOND, event_timestamp) AS window_start, count(*) AS events,
       CAST(coalesce(sum(test_data), 0) AS BIGINT) AS test_data_sum
FROM events WHERE watermark IS NULL OR event_timestamp >= watermark
GROUP BY 1 HAVING window_start + INTERVAL 25 SECOND <= (SELECT min(latest) FROM partitions)"""

LATE_TRANSACTIONS = f"""
SELECT *, epoch_ms(watermark_at) - epoch_ms(transaction_date) AS late_ms
FROM (SELECT topic_partition, topic_offset, account_no, transaction_date,
             max(transaction_date) OVER ({_PRECEDING_OFFSETS_WINDOW}) - INTERVAL 15 SECOND AS watermark_at
      FROM {sql.DECODED_TRANSACTIONS})
WHERE transaction_date < watermark_at"""

HOURLY_TOTALS = f"""
SELECT account_no, date_trunc('hour', transaction_date) AS hour_start, count(*) AS transactions,
       sum(withdrawn) AS withdrawal_total, sum(deposited) AS deposit_total
FROM {_BOOKED} GROUP BY 1, 2"""

LATEST_BALANCES = f"""
SELECT account_no, transaction_date AS balance_at, balance_amt FROM {_BOOKED} WHERE stated_balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_no
    ORDER BY transaction_date DESC, appended_at DESC, topic_partition DESC, topic_offset DESC) = 1"""

VELOCITY_ALERTS = f"""
SELECT account_no, time_bucket(INTERVAL 5 MINUTE, transaction_date) - to_minutes(earlier) AS window_start,
       count(*) AS withdrawals, sum(withdrawn) AS withdrawal_total
FROM (SELECT *, unnest([0, 5]) AS earlier FROM {_BOOKED} WHERE withdrawn > 0)
GROUP BY 1, 2 HAVING count(*) >= 5"""

HISTORY_ALERTS = f"""
WITH history AS (
         SELECT account_number,
                max(if(isfinite(withdrawal_amount) AND withdrawal_amount > 0, withdrawal_amount, 0)) AS previous_max
         FROM warehouse_transactions GROUP BY 1),
     withdrawals AS (
         SELECT topic_partition, topic_offset, {sql.digits("account_no")} AS account_number, withdrawal_amt
         FROM {sql.DECODED_TRANSACTIONS} WHERE withdrawal_amt > 0 AND account_number <> '')
SELECT *, if(previous_max IS NULL, 'unknown_account', 'above_history') AS reason
FROM withdrawals LEFT JOIN history USING (account_number)
WHERE previous_max IS NULL OR withdrawal_amt > previous_max"""

ACCOUNT_SESSIONS = f"""
WITH gaps AS (
         SELECT *, transaction_date - lag(transaction_date) OVER by_time AS silence FROM {_BOOKED}
         WINDOW by_time AS (PARTITION BY account_no ORDER BY transaction_date)),
     numbered AS (
         SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE)
                       OVER (PARTITION BY account_no ORDER BY transaction_date) AS session_no
         FROM gaps)
SELECT account_no, min(transaction_date) AS first_at, max(transaction_date) AS last_at,
       count(*) AS transactions, sum(deposited) - sum(withdrawn) AS net_flow
FROM numbered GROUP BY account_no, session_no"""

REVERSAL_PAIRS = f"""
WITH booked AS {_BOOKED}
SELECT r.topic_partition AS reversal_partition, r.topic_offset AS reversal_offset,
       o.topic_partition AS original_partition, o.topic_offset AS original_offset, r.account_no,
       r.deposited AS amount, epoch_ms(r.transaction_date) - epoch_ms(o.transaction_date) AS gap_ms
FROM booked r JOIN booked o ON r.account_no = o.account_no AND r.deposited = o.withdrawn
WHERE r.deposited > 0 AND regexp_matches(r.transaction_details, '^ *[Rr][Ee][Vv][Ee][Rr][Ss][Aa][Ll]')
  AND o.transaction_date BETWEEN r.transaction_date - INTERVAL 7 DAY AND r.transaction_date
  AND (r.topic_partition, r.topic_offset) <> (o.topic_partition, o.topic_offset)"""
