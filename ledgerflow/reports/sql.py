"""Reference DuckDB queries that compute each report's expected output from the snapshot tables."""

from ledgerflow.operators import sql

_FLOWS = "sum(withdrawn) AS withdrawal_total, sum(deposited) AS deposit_total"
_BALANCES = f"(FROM {sql.BOOKED_FACTS} WHERE isfinite(balance_amount))"

MONTHLY_TOTALS = f"""
SELECT account_number, month_start, count(*) AS transactions, {_FLOWS},
       deposit_total - withdrawal_total AS net_flow
FROM {sql.LEDGER_FACTS} GROUP BY 1, 2"""

PERIOD_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, CAST({start} AS DATE) AS period_start, count(*) AS transactions,
           count(DISTINCT nullif(account_number, '')) AS accounts, {_FLOWS}
    FROM {sql.LEDGER_FACTS} WHERE day IS NOT NULL GROUP BY 1, 2"""
    for grain, start in [
        *[
            (grain, f"date_trunc('{grain}', day)")
            for grain in ("day", "month", "quarter", "year")
        ],
        ("all", "NULL"),
    ]
)

TRAILING_FLOWS = f"""
SELECT DISTINCT account_number, day AS flow_day,
       sum(deposited) OVER one - sum(withdrawn) OVER one AS net_day,
       sum(deposited) OVER seven - sum(withdrawn) OVER seven AS net_7d,
       sum(deposited) OVER thirty - sum(withdrawn) OVER thirty AS net_30d, count(*) OVER thirty AS transactions_30d
FROM {sql.BOOKED_FACTS}
WINDOW one AS (PARTITION BY account_number, day),
       seven AS (PARTITION BY account_number ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
       thirty AS (PARTITION BY account_number ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)"""

CHANNEL_SHARES = f"""
SELECT month_start,
       coalesce(nullif(upper(regexp_extract(nullif(transaction_details, 'nan'), '[A-Za-z]+')), ''), 'UNKNOWN')
           AS channel,
       count(*) AS transactions, {_FLOWS}, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS month_share
FROM {sql.LEDGER_FACTS} WHERE day IS NOT NULL GROUP BY 1, 2"""

VALUE_DATE_LAGS = f"""
SELECT regexp_matches(chq_no, '[0-9]') IS TRUE AS has_cheque,
       CAST(CAST(value_date AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS lag_days,
       count(*) AS transactions,
       sum(abs({sql.cents("withdrawal_amt")})) + sum(abs({sql.cents("deposit_amt")})) AS turnover
FROM (SELECT DISTINCT * FROM streamed_transactions)
WHERE transaction_date > TIMESTAMP '1970-01-01' AND value_date > TIMESTAMP '1970-01-01' GROUP BY 1, 2"""

ACCOUNT_SUMMARIES = f"""
SELECT *, rank() OVER (ORDER BY turnover DESC) AS turnover_rank,
       CAST(turnover AS DOUBLE) / nullif(CAST(sum(turnover) OVER () AS DOUBLE), 0) AS turnover_share
FROM (SELECT account_number, count(*) AS transactions, min(day) AS first_day, max(day) AS last_day,
             count(DISTINCT day) AS active_days, sum(abs(withdrawn)) + sum(abs(deposited)) AS turnover
      FROM {sql.LEDGER_FACTS} WHERE account_number <> '' GROUP BY 1)"""

INACTIVITY_GAPS = f"""
SELECT account_number, day AS last_active_day,
       lead(day) OVER (PARTITION BY account_number ORDER BY day) AS next_active_day,
       CAST(coalesce(next_active_day, max(day) OVER ()) - day AS INTEGER) AS gap_days
FROM (SELECT DISTINCT account_number, day FROM {sql.BOOKED_FACTS}) QUALIFY gap_days >= 60"""

CLOSING_BALANCES = f"""
WITH days AS (
         SELECT account_number, day, count(*) AS n,
                last(balance_amount ORDER BY transaction_date, transaction_id) AS closing_balance
         FROM {_BALANCES} GROUP BY 1, 2),
     calendar AS (
         SELECT account_number, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM days GROUP BY 1)
SELECT account_number, calendar.day AS balance_day, closing_balance,
       if(days.day = calendar.day, n, 0) AS transactions
FROM calendar ASOF JOIN days USING (account_number, day)"""

OVERDRAFTS = f"""
WITH neighbours AS (
         SELECT *, (lag(balance_amount) OVER postings < 0) IS NOT TRUE AS opens,
                lead(transaction_date) OVER postings AS next_date, row_number() OVER postings AS place
         FROM {_BALANCES}
         WINDOW postings AS (PARTITION BY account_number ORDER BY transaction_date, transaction_id)),
     numbered AS (
         SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_number ORDER BY place) AS spell_no
         FROM neighbours WHERE balance_amount < 0)
SELECT account_number, spell_no, min(transaction_date) AS started_at, last(next_date ORDER BY place) AS ended_at,
       count(*) AS transactions, min(balance_amount) AS lowest_balance
FROM numbered GROUP BY 1, 2"""

LARGEST_WITHDRAWALS = """
SELECT account_number,
       CAST(row_number() OVER (PARTITION BY account_number ORDER BY withdrawal_amount DESC, transaction_id)
            AS INTEGER) AS place,
       transaction_id, transaction_date, transaction_details, withdrawal_amount
FROM warehouse_transactions WHERE account_number <> '' AND isfinite(withdrawal_amount) AND withdrawal_amount > 0
QUALIFY place <= 5"""

MONTHLY_SAMPLE = f"""
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start ORDER BY sha256(transaction_id)) AS INTEGER) AS draw_no,
       transaction_id, account_number, withdrawal_amount, deposit_amount,
       count(*) OVER (PARTITION BY month_start) AS group_rows
FROM {sql.LEDGER_FACTS} QUALIFY draw_no <= 25"""

DUPLICATE_CHEQUES = rf"""
SELECT account_number, coalesce(nullif(ltrim(regexp_extract(cheque_number, '\d+'), '0'), ''), '0') AS cheque,
       count(*) AS payments, count(DISTINCT withdrawn) AS distinct_amounts, sum(withdrawn) AS withdrawal_total
FROM {sql.LEDGER_FACTS}
WHERE account_number <> '' AND withdrawn > 0 AND regexp_full_match(cheque_number, ' *\d+(\.0)? *')
GROUP BY 1, 2 HAVING count(*) > 1"""

OUTLIER_WITHDRAWALS = f"""
WITH centred AS (
         SELECT transaction_id, account_number, withdrawn AS amount, count(*) OVER account AS history,
                median(CAST(withdrawn AS DECIMAL(30,4))) OVER account AS centre
         FROM {sql.LEDGER_FACTS} WHERE account_number <> '' AND withdrawn > 0
         WINDOW account AS (PARTITION BY account_number)),
     spread AS (
         SELECT *, median(abs(amount - centre)) OVER (PARTITION BY account_number) AS deviation FROM centred)
SELECT transaction_id, account_number, amount, CAST(centre AS DOUBLE) AS median_amount,
       CAST(deviation AS DOUBLE) AS median_deviation, CAST(amount - centre AS DOUBLE) / median_deviation AS score
FROM spread WHERE history >= 20 AND deviation > 0 AND amount - centre > 50 * deviation"""

MONTHLY_PAYMENTS = f"""
SELECT account_number, narration, count(DISTINCT day) AS payment_days,
       count(*) FILTER (gap BETWEEN 26 AND 35) AS monthly_gaps, min(day) AS first_day, max(day) AS last_day,
       last(withdrawal_amount ORDER BY transaction_date, transaction_id) AS last_amount
FROM (SELECT *, day - lag(day) OVER (PARTITION BY account_number, narration ORDER BY day) AS gap
      FROM {sql.BOOKED_FACTS}
      WHERE narration IS NOT NULL AND isfinite(withdrawal_amount) AND withdrawal_amount > 0)
GROUP BY 1, 2 HAVING payment_days >= 4 AND 4 * monthly_gaps >= 3 * (payment_days - 1)"""

FREQUENT_NARRATIONS = f"""
SELECT narration, count(*) AS estimated_rows FROM {sql.LEDGER_FACTS} WHERE narration IS NOT NULL
GROUP BY 1 QUALIFY 200 * count(*) >= sum(count(*)) OVER ()"""
