"""Column names and schemas for transactions at each stage, from bank statement to warehouse.

A record has three sets of column names: sheet headers, also used as topic message fields; cell
columns, also used as exported record fields and stream sink columns; and ledger columns, used in
staging and the warehouse.
"""

# Sheet header or message field -> cell column or record field, in sheet order.
CELL_COLUMN_BY_HEADER = {
    "Account No": "account_no",
    "DATE": "transaction_date",
    "TRANSACTION DETAILS": "transaction_details",
    "CHQ.NO.": "chq_no",
    "VALUE DATE": "value_date",
    "WITHDRAWAL AMT": "withdrawal_amt",
    "DEPOSIT AMT": "deposit_amt",
    "BALANCE AMT": "balance_amt",
    ".": "dot_mark",
}
DATE_HEADERS = ("DATE", "VALUE DATE")
AMOUNT_HEADERS = ("WITHDRAWAL AMT", "DEPOSIT AMT", "BALANCE AMT")
CELL_COLUMNS = tuple(CELL_COLUMN_BY_HEADER.values())

# Amount cell column -> corresponding ledger column in staging.
LEDGER_AMOUNT_BY_CELL = {
    "withdrawal_amt": "withdrawal_amount",
    "deposit_amt": "deposit_amount",
    "balance_amt": "balance_amount",
}
AMOUNT_CELLS = tuple(LEDGER_AMOUNT_BY_CELL)
LEDGER_AMOUNTS = tuple(LEDGER_AMOUNT_BY_CELL.values())

LEDGER_KEY = ("transaction_id",)
LEDGER_VALUES = (
    "account_number",
    "transaction_date",
    "transaction_details",
    "cheque_number",
    *LEDGER_AMOUNTS,
)
LEDGER_COLUMNS = (*LEDGER_KEY, *LEDGER_VALUES)
KEYED_LEDGER_KEY = ("transaction_date", "account_number")

# Unique keys for a file version, a sheet row and a topic message.
FILE_VERSION = ("path", "file_digest")
SHEET_POSITION = ("source_file", "source_row")
TOPIC_POSITION = ("topic_partition", "topic_offset")

# Sentinel strings for missing values in stored ledgers.
NO_CHEQUE = "N/A"
NO_DETAILS = "nan"

_LEDGER_COMMON_FIELDS = (
    "transaction_details string, cheque_number string, "
    "withdrawal_amount double, deposit_amount double, balance_amount double"
)
LEDGER = f"transaction_id string, account_number string, transaction_date timestamp, {_LEDGER_COMMON_FIELDS}"
KEYED_LEDGER = (
    f"transaction_date string, account_number string, {_LEDGER_COMMON_FIELDS}"
)
STATEMENT_ROWS = "source_file string, source_row bigint, " + ", ".join(
    f"{c} string" for c in CELL_COLUMNS
)
MESSAGES = (
    "topic_partition bigint, topic_offset bigint, appended_at timestamp, payload string"
)
TRANSACTION_SINK = (
    "account_no string, transaction_date timestamp_ntz, transaction_details string, chq_no string, "
    "value_date timestamp_ntz, withdrawal_amt double, deposit_amt double, balance_amt double"
)
AMOUNT_UPDATES = "write_seq bigint, id string, amount double"
LABELS = "transaction_id string, category string"
BINARY_FILES = "path string, modified_at timestamp, content binary"
TEXT_FILES = "path string, modified_at timestamp, content string"
