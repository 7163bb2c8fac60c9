"""DuckDB reference queries that compute the expected transfer analysis results from the snapshot tables."""

from ledgerflow.operators import sql

_PAYEE = r"regexp_extract(transaction_details, '(?i)^ *XFER +TO +(\d+)', 1)"
_PAYER = r"regexp_extract(transaction_details, '(?i)^ *XFER +FROM +(\d+)', 1)"

_TRANSFERS = f"""(
    SELECT account_number AS payer, {_PAYEE} AS payee, transaction_date FROM warehouse_transactions
    WHERE payer <> '' AND payee NOT IN ('', payer) AND isfinite(withdrawal_amount) AND withdrawal_amount > 0)"""


def _legs(payer: str, payee: str, amount: str, id_name: str) -> str:
    return f"""(
        SELECT {payer} AS payer, {payee} AS payee, {amount} AS amount, transaction_id AS {id_name},
               row_number() OVER (PARTITION BY payer, payee, amount
                                  ORDER BY transaction_date NULLS FIRST, transaction_id) AS pair_no
        FROM {sql.LEDGER_FACTS} WHERE payer <> '' AND payee <> '' AND amount > 0)"""


PAIRED_LEGS = f"""
SELECT payer, payee, amount, pair_no, out_id, in_id
FROM {_legs("account_number", _PAYEE, "withdrawn", "out_id")}
FULL JOIN {_legs(_PAYER, "account_number", "deposited", "in_id")} USING (payer, payee, amount, pair_no)"""

LINKED_GROUPS = f"""
WITH RECURSIVE
    links AS (SELECT payer, payee FROM {_TRANSFERS} UNION SELECT payee, payer FROM {_TRANSFERS}),
    accounts AS (
        SELECT account_number FROM warehouse_transactions WHERE account_number <> '' UNION SELECT payee FROM links),
    linked AS (
        SELECT account_number, account_number AS other FROM accounts
        UNION SELECT account_number, payee FROM linked JOIN links ON payer = other)
SELECT account_number, min(other) AS group_id, count(*) AS group_size FROM linked GROUP BY 1"""

TRANSFER_CYCLES = f"""
WITH RECURSIVE
    transfers AS {_TRANSFERS},
    links AS (SELECT DISTINCT payer, payee FROM transfers),
    paths AS (FROM links UNION SELECT paths.payer, links.payee FROM paths JOIN links ON links.payer = paths.payee),
    mutual AS (FROM paths INTERSECT SELECT payee, payer FROM paths),
    members AS (SELECT payer, min(payee) AS circle_id, count(*) AS circle_size FROM mutual GROUP BY 1)
SELECT payer AS account_number, circle_id, circle_size, count(*) AS transfers_within
FROM transfers JOIN mutual USING (payer, payee) JOIN members USING (payer) GROUP BY 1, 2, 3"""

TRACED_FUNDS = f"""
WITH RECURSIVE
    transfers AS (FROM {_TRANSFERS} WHERE transaction_date > {sql.EPOCH}),
    source AS (
        SELECT account_number FROM warehouse_transactions WHERE account_number IN (SELECT payer FROM transfers)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    arrivals AS (
        SELECT account_number, account_number AS source_account, {sql.EPOCH} AS arrival FROM source
        UNION SELECT payee, source_account, transaction_date
              FROM arrivals JOIN transfers ON payer = account_number AND transaction_date >= arrival)
SELECT account_number, source_account, min(arrival) AS reached_at
FROM arrivals WHERE account_number <> source_account GROUP BY 1, 2"""
