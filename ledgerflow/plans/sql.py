"""DuckDB SQL for the expected output of the batch jobs, run against the snapshot tables."""

from ledgerflow.operators import sql

_STAGED_VALUES = f"""account_no AS account_number,
    coalesce({sql.to_utc("date_trunc('second', parsed_at)")}, {sql.EPOCH}) AS transaction_date,
    transaction_details, coalesce(chq_no, 'N/A') AS cheque_number,
    coalesce({sql.parse_money("withdrawal_amt")}, 0) AS withdrawal_amount,
    coalesce({sql.parse_money("deposit_amt")}, 0) AS deposit_amount,
    coalesce({sql.parse_money("balance_amt")}, 0) AS balance_amount"""

STAGED_ROWS = f"""
SELECT source_file, source_row,
       CAST(CAST(md5(source_row || '||' || source_file) AS UUID) AS VARCHAR) AS transaction_id, {_STAGED_VALUES}
FROM {sql.VALIDATED_ROWS} WHERE len(bad) = 0"""

REJECTED_ROWS = f"""
SELECT source_file, source_row, bad[1][1] AS bad_column, bad[1][2] AS bad_value,
       CAST(len(bad) AS INTEGER) AS bad_cells
FROM {sql.VALIDATED_ROWS} WHERE len(bad) > 0"""

REPAIRED_ROWS = f"""
SELECT source_file, source_row, {_STAGED_VALUES}, CAST(len(bad) AS INTEGER) AS repaired_cells
FROM {sql.VALIDATED_ROWS}
WHERE len(bad) > 0 AND len(list_filter(bad, lambda cell: {sql.parse_money("cell[2]")} IS NULL)) = 0"""

CLEAN_LEDGER = f"SELECT * REPLACE ({sql.digits('account_number')} AS account_number) FROM ({STAGED_ROWS})"

_LEGACY_DEFECTS = f"""REPLACE (
    {sql.digits("account_number")} AS account_number,
    coalesce(transaction_details, 'nan') AS transaction_details,
    {sql.legacy_scrub("withdrawal_amount")} AS withdrawal_amount,
    {sql.legacy_scrub("deposit_amount")} AS deposit_amount,
    {sql.legacy_scrub("balance_amount")} AS balance_amount)"""

LEGACY_LEDGER = (
    f"SELECT * EXCLUDE (transaction_id) {_LEGACY_DEFECTS} FROM ({STAGED_ROWS})"
)

LEGACY_WAREHOUSE = f"SELECT * {_LEGACY_DEFECTS} FROM staging_transactions"

LATEST_DELIVERIES = f"""
WITH in_force AS (
    SELECT string_split(source_file, '/')[-1] AS statement_name, max(source_file) AS source_file
    FROM statement_rows GROUP BY 1)
SELECT * EXCLUDE (transaction_id) FROM in_force JOIN ({STAGED_ROWS}) USING (source_file)"""

_UNPUBLISHED = f"""
SELECT * REPLACE ({sql.digits("account_number")} AS account_number)
FROM staging_transactions ANTI JOIN warehouse_transactions USING (transaction_id)"""

PUBLISHED_WAREHOUSE = f"SELECT * FROM warehouse_transactions UNION ALL {_UNPUBLISHED}"

UNIFIED_LEDGER = f"""
WITH batch AS ({PUBLISHED_WAREHOUSE}),
     earliest AS (
         SELECT *, {sql.STREAM_SIGNATURE} AS signature FROM {sql.DECODED_TRANSACTIONS}
         QUALIFY row_number() OVER (
             PARTITION BY signature ORDER BY appended_at, topic_partition, topic_offset) = 1)
SELECT *, 'batch' AS route FROM batch
UNION ALL
SELECT NULL, signature.account_number, signature.transaction_date, transaction_details,
       coalesce(nullif(chq_no, ''), 'N/A'), withdrawal_amt, deposit_amt, balance_amt, 'stream'
FROM earliest ANTI JOIN (SELECT {sql.BATCH_SIGNATURE} AS signature FROM batch) USING (signature)"""

REFRESHED_MONTHLY_TOTALS = f"""
SELECT account_number,
       CASE WHEN transaction_date > {sql.EPOCH}
            THEN CAST(date_trunc('month', {sql.to_utc("transaction_date")}) AS DATE) END AS month_start,
       count(*) AS transactions, sum({sql.cents("withdrawal_amount")}) AS withdrawal_total,
       sum({sql.cents("deposit_amount")}) AS deposit_total, deposit_total - withdrawal_total AS net_flow,
       count(*) FILTER (is_new) AS added_rows
FROM (SELECT *, false AS is_new FROM warehouse_transactions UNION ALL SELECT *, true FROM ({_UNPUBLISHED}))
GROUP BY 1, 2"""

_BAD_FIELDS = ", ".join(
    f"CASE WHEN f['{key}'] IS NOT NULL AND {convert(key)} IS NULL THEN '{key}' END"
    for keys, convert in [
        (("DATE", "VALUE DATE"), sql.field_time),
        (("WITHDRAWAL AMT", "DEPOSIT AMT", "BALANCE AMT"), sql.field_number),
    ]
    for key in keys
)

DEAD_LETTERS = rf"""
WITH checked AS (
    SELECT topic_partition, topic_offset, nullif(concat_ws(',', {_BAD_FIELDS}), '') AS bad_fields
    FROM {sql.json_objects("transaction_messages")})
SELECT topic_partition, topic_offset, payload,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT {sql.is_valid_json("payload")} THEN 'malformed'
            WHEN {sql.json_type("payload")} <> 'OBJECT' THEN 'not_object'
            WHEN bad_fields IS NOT NULL THEN 'bad_field' END AS reason,
       bad_fields
FROM transaction_messages LEFT JOIN checked USING (topic_partition, topic_offset)
WHERE reason IS NOT NULL"""

ARCHIVED_DAYS = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_day, count(*) AS transactions,
       count(DISTINCT account_no) AS accounts, sum({sql.cents("withdrawal_amt")}) AS withdrawal_total,
       sum({sql.cents("deposit_amt")}) AS deposit_total
FROM {sql.DECODED_TRANSACTIONS} GROUP BY 1"""

UPSERTED_KEYED_LEDGER = f"""
WITH last_writes AS (
    SELECT * EXCLUDE (is_last), count(*) OVER (PARTITION BY transaction_date, account_number)
    FROM {sql.KEYED_WRITES} QUALIFY is_last)
SELECT *, CAST(0 AS BIGINT) AS writes
FROM keyed_ledger ANTI JOIN last_writes USING (transaction_date, account_number)
UNION ALL FROM last_writes"""

DEDUPLICATED_STAGING = """
SELECT min(transaction_id) AS transaction_id, * EXCLUDE (transaction_id), count(*) AS copies
FROM staging_transactions GROUP BY ALL"""

COMPACTED_SINK = "SELECT *, count(*) AS copies FROM streamed_transactions GROUP BY ALL"
