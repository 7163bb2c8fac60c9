"""DuckDB reference queries that define the expected audit results for the snapshot's tables."""

from collections.abc import Iterable

from ledgerflow.operators import sql
from ledgerflow.schemas import AMOUNT_CELLS, CELL_COLUMNS, LEDGER_AMOUNTS, LEDGER_VALUES

_TOPIC_TABLES = ("transaction_messages", "statement_messages", "event_messages")


def _union_all(queries: Iterable[str]) -> str:
    return "(" + " UNION ALL ".join(queries) + ")"


def _cell_to_decimal(cell: str) -> str:
    decimal_expr = f"TRY_CAST(if({sql.number(cell)} = 0, '0', {cell}) AS DECIMAL(18,2))"
    return f"CASE WHEN {sql.number(cell)} IS NOT NULL THEN CAST({decimal_expr} AS DECIMAL(38,2)) END"


def _parse_legacy_amount(cell: str) -> str:
    return sql.number(f"regexp_replace({cell}, '[^0-9.]', '', 'g')")


FILE_INVENTORY = """
SELECT path, octet_length(content) AS size_bytes, sha256(content) AS sha256, path = min(path) OVER () AS is_first,
       nullif(min(path) OVER (PARTITION BY content), path) AS copy_of
FROM statement_files WHERE suffix(path, '.xlsx')"""

RECORD_FILE_STATUS = f"""
WITH typed AS (
    SELECT path, {sql.json_type("content")} AS kind,
           json_type(CASE WHEN kind = 'ARRAY' THEN content END, '$[*]') AS elements
    FROM record_files)
SELECT path, CASE WHEN kind IS NULL THEN 'invalid_json' WHEN kind = 'ARRAY' THEN 'ok' ELSE 'not_array' END AS status,
       len(list_filter(elements, lambda element: element = 'OBJECT')) AS records,
       len(elements) - records AS other_elements
FROM typed"""

LOAD_AUDIT = f"""
SELECT source_file, count(*) AS rows_read, count(*) FILTER (good) AS rows_accepted,
       count(*) FILTER (NOT good) AS rows_rejected,
       count(*) FILTER (good AND parsed_at IS NULL) AS dates_defaulted,
       count(*) FILTER (good AND chq_no IS NULL) AS cheques_defaulted,
       {" + ".join(f"count(*) FILTER (good AND {sql.is_blank(cell)})" for cell in AMOUNT_CELLS)} AS amounts_defaulted,
       coalesce(sum({sql.cents(sql.number("withdrawal_amt"))}) FILTER (good), 0) AS withdrawal_total,
       coalesce(sum({sql.cents(sql.number("deposit_amt"))}) FILTER (good), 0) AS deposit_total
FROM (SELECT *, len(bad) = 0 AS good FROM {sql.VALIDATED_ROWS}) GROUP BY ROLLUP (source_file)"""

AMOUNT_READINGS = f"""
SELECT source_file, source_row, {sql.parse_money("withdrawal_amt")} AS withdrawal_amount,
       {sql.parse_money("deposit_amt")} AS deposit_amount, {sql.parse_money("balance_amt")} AS balance_amount,
       {_parse_legacy_amount("withdrawal_amt")} AS withdrawal_compat,
       {_parse_legacy_amount("deposit_amt")} AS deposit_compat, {_parse_legacy_amount("balance_amt")} AS balance_compat
FROM statement_rows"""

DATE_READINGS = f"""
SELECT source_file, source_row,
       CASE WHEN coalesce(trim(transaction_date, ' '), '') = '' THEN 'missing'
            WHEN judged.parsed_at IS NULL THEN 'invalid'
            WHEN contains(transaction_date, '/') THEN 'slash'
            WHEN regexp_matches(transaction_date, '-[A-Za-z]') THEN 'month_name' ELSE 'iso' END AS date_format,
       {sql.to_utc("date_trunc('millisecond', judged.parsed_at)")} AS parsed_at,
       coalesce(strftime(judged.parsed_at, '%Y-%m-%d %H:%M:%S'), '1970-01-01 00:00:00') AS staged_text,
       date_format = 'slash' AND day(judged.parsed_at) <= 12
           AND day(judged.parsed_at) <> month(judged.parsed_at) AS ambiguous
FROM {sql.VALIDATED_ROWS} AS judged"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_cells,
           CAST(coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0) AS BIGINT) AS blank_cells,
           count(value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
    FROM (SELECT {name} AS value, count(*) AS n FROM statement_rows GROUP BY 1)"""
    for name in CELL_COLUMNS
)

_POSTINGS = f"""(
    SELECT source_file, source_row, {sql.digits("account_no")} AS account_number,
           CAST({sql.parse_date("transaction_date")} AS DATE) AS day, {_cell_to_decimal("balance_amt")} AS balance,
           coalesce({_cell_to_decimal("deposit_amt")}, 0) - coalesce({_cell_to_decimal("withdrawal_amt")}, 0) AS movement
    FROM statement_rows WHERE account_number <> '')"""

_STATEMENT_WINDOW = "PARTITION BY source_file, account_number ORDER BY source_row"

CONTINUITY_BREAKS = f"""
SELECT *, stated_balance - expected_balance AS difference
FROM (SELECT source_file, source_row, account_number, lag(source_row) OVER ({_STATEMENT_WINDOW}) AS previous_row,
             balance AS stated_balance, lag(balance) OVER ({_STATEMENT_WINDOW}) + movement AS expected_balance
      FROM {_POSTINGS})
WHERE stated_balance <> expected_balance"""

REBUILT_BALANCES = f"""
WITH anchored AS (
    SELECT *, sum(movement) OVER ({_STATEMENT_WINDOW}) AS moved,
           coalesce(max(source_row) FILTER (balance IS NOT NULL) OVER ({_STATEMENT_WINDOW}),
                    min(source_row) FILTER (balance IS NOT NULL) OVER ({_STATEMENT_WINDOW} DESC)) AS anchor_row
    FROM {_POSTINGS})
SELECT gap.source_file, gap.source_row, gap.account_number, gap.anchor_row,
       anchor.balance + gap.moved - anchor.moved AS rebuilt_balance
FROM anchored gap
LEFT JOIN anchored anchor ON anchor.source_file = gap.source_file AND anchor.source_row = gap.anchor_row
WHERE gap.balance IS NULL"""

STATEMENT_CHAIN = f"""
WITH statements AS (
    SELECT account_number, source_file, min(day) AS first_day, max(day) AS last_day,
           first(balance - movement ORDER BY source_row) AS opening_balance,
           last(balance ORDER BY source_row) AS closing_balance
    FROM {_POSTINGS} GROUP BY 1, 2 HAVING first_day IS NOT NULL)
SELECT *, lag(source_file) OVER chain AS previous_file,
       CASE WHEN previous_file IS NULL THEN 'first'
            WHEN first_day <= lag(last_day) OVER chain THEN 'overlap'
            WHEN opening_balance = lag(closing_balance) OVER chain THEN 'continuous'
            WHEN opening_balance <> lag(closing_balance) OVER chain THEN 'gap' ELSE 'unknown' END AS status
FROM statements WINDOW chain AS (PARTITION BY account_number ORDER BY first_day, source_file)"""

_CHANGED_CELL_COUNT = " + ".join(
    f"CAST(new.{c} IS DISTINCT FROM old.{c} AS INTEGER)" for c in CELL_COLUMNS
)

REDELIVERY_CHANGES = f"""
WITH pairs AS (
         SELECT source_file, lag(source_file)
                    OVER (PARTITION BY string_split(source_file, '/')[-1] ORDER BY source_file) AS previous_file
         FROM (SELECT DISTINCT source_file FROM statement_rows) QUALIFY previous_file IS NOT NULL),
     new AS (FROM pairs JOIN statement_rows USING (source_file)),
     old AS (FROM pairs JOIN (SELECT * RENAME (source_file AS previous_file) FROM statement_rows)
             USING (previous_file))
SELECT source_file, source_row, previous_file,
       CASE WHEN old.source_row IS NULL THEN 'added' WHEN new.source_row IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN {_CHANGED_CELL_COUNT} END AS changed_cells
FROM new FULL JOIN old USING (source_file, previous_file, source_row)
WHERE changed_cells IS DISTINCT FROM 0"""

_FINITE_AMOUNTS = """(
    SELECT *, if(isfinite(withdrawal_amount), withdrawal_amount, 0) AS withdrawal,
           if(isfinite(deposit_amount), deposit_amount, 0) AS deposit
    FROM staging_transactions)"""

RULE_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows,
           min(transaction_id) FILTER ({failure_condition}) AS example_id
    FROM {_FINITE_AMOUNTS}"""
    for rule, failure_condition in {
        "account_missing": "regexp_matches(account_number, '[0-9]') IS NOT TRUE",
        "date_missing": f"(transaction_date > {sql.EPOCH}) IS NOT TRUE",
        "details_missing": "regexp_full_match(transaction_details, ' *|nan') IS NOT FALSE",
        "amount_missing": " OR ".join(
            f"isfinite({name}) IS NOT TRUE" for name in LEDGER_AMOUNTS
        ),
        "negative_movement": "least(withdrawal, deposit) < 0",
        "both_sides": "withdrawal <> 0 AND deposit <> 0",
        "no_movement": "withdrawal = 0 AND deposit = 0",
    }.items()
)

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM w.{c} THEN '{c}' END" for c in LEDGER_VALUES
)

WAREHOUSE_DIFFERENCES = f"""
SELECT s.transaction_id,
       CASE WHEN w.transaction_id IS NULL THEN 'new'
            WHEN coalesce({_CHANGED_COLUMN_NAMES}) IS NULL THEN 'same' ELSE 'changed' END AS status,
       CASE WHEN status = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_NAMES}) END AS changed_columns
FROM (SELECT * REPLACE ({sql.digits("account_number")} AS account_number) FROM staging_transactions) s
LEFT JOIN warehouse_transactions w ON s.transaction_id = w.transaction_id"""

SCRUB_DAMAGE = f"""
SELECT coalesce({sql.digits("account_number")}, '') AS account_number, amount_column, count(*) AS checked,
       count(*) FILTER (amount < 0) AS sign_lost,
       count(*) FILTER (amount <> 0 AND (abs(amount) < 0.001 OR abs(amount) >= 1e7)) AS size_changed,
       sum({sql.cents("amount")}) AS true_total, sum({sql.cents(sql.legacy_scrub("amount"))}) AS scrubbed_total
FROM staging_transactions UNPIVOT (amount FOR amount_column IN ({", ".join(LEDGER_AMOUNTS)}))
WHERE isfinite(amount) GROUP BY 1, 2"""

ROUTE_RECONCILIATION = f"""
WITH batch AS (SELECT {sql.BATCH_SIGNATURE} AS signature, count(*) AS n FROM staging_transactions GROUP BY 1),
     stream AS (
         SELECT {sql.STREAM_SIGNATURE} AS signature, count(*) AS n FROM {sql.DECODED_TRANSACTIONS} GROUP BY 1)
SELECT unnest(signature), coalesce(batch.n, 0) AS batch_rows, coalesce(stream.n, 0) AS stream_rows,
       CASE WHEN stream.n IS NULL THEN 'batch_only' WHEN batch.n IS NULL THEN 'stream_only'
            WHEN batch.n = stream.n THEN 'matched' ELSE 'count_differs' END AS status
FROM batch FULL JOIN stream USING (signature)"""

ACCOUNT_SPELLINGS = f"""
WITH staged AS (SELECT account_number AS spelling, count(*) AS n FROM staging_transactions GROUP BY 1),
     streamed AS (SELECT account_no AS spelling, count(*) AS n FROM streamed_transactions GROUP BY 1),
     spellings AS (
         SELECT spelling, nullif({sql.digits("spelling")}, '') AS account_number,
                coalesce(staged.n, 0) AS staging_rows, coalesce(streamed.n, 0) AS stream_rows
         FROM staged FULL JOIN streamed USING (spelling) WHERE spelling IS NOT NULL)
SELECT *, account_number IS NOT NULL AND row_number() OVER (
              PARTITION BY account_number ORDER BY staging_rows + stream_rows DESC, spelling) = 1 AS is_main
FROM spellings"""

FIELD_TYPES = f"""
SELECT topic, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM {_union_all(f"SELECT '{topic}' AS topic, * FROM {sql.json_members(topic)}" for topic in _TOPIC_TABLES)}
GROUP BY 1, 2, 3"""

OFFSET_GAPS = f"""
SELECT topic, topic_partition, topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER log - 1 AS last_missing, last_missing - topic_offset AS missing_offsets,
       appended_at AS before_at, lead(appended_at) OVER log AS after_at
FROM {_union_all(f"SELECT '{topic}' AS topic, * FROM {topic}" for topic in _TOPIC_TABLES)}
WINDOW log AS (PARTITION BY topic, topic_partition ORDER BY topic_offset)
QUALIFY missing_offsets > 0"""

OVERWRITTEN_WRITES = f"""
SELECT account_number, count(*) AS writes, count(*) FILTER (is_lost) AS overwritten,
       sum(if(is_lost, {sql.cents("withdrawal_amt")}, 0)) AS lost_withdrawals,
       sum(if(is_lost, {sql.cents("deposit_amt")}, 0)) AS lost_deposits
FROM (SELECT * EXCLUDE (is_last), NOT bool_or(is_last) AS is_lost FROM {sql.KEYED_WRITES} GROUP BY ALL)
GROUP BY 1"""
