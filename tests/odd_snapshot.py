"""Generate a small snapshot of edge cases: nulls, ties, duplicates, boundary values and malformed files and messages.

All accounts, payments and corrupted strings are synthetic. Each table is skewed: one account, file,
topic partition or duplicated row makes up about a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledgerflow.schemas import CELL_COLUMN_BY_HEADER
from tests.support import make_arrow_table, utc, make_workbook

HEADERS = list(CELL_COLUMN_BY_HEADER)
ACCOUNTS = [f"{number * 7919:012d}" for number in range(1, 25)]
EDGE_CASE_ACCOUNTS = [
    None,
    "",
    " ",
    "none",
    "１２３",
    "\t0012\u00a0",
    " 0012-34' ",
    "A/C 7",
    "7\n",
]
EDGE_CASE_DETAILS = [
    None,
    "",
    "  ",
    "nan",
    "NaN",
    " nan",
    "123",
    "é 😀",
    'say "hi" \\',
    "two\nlines",
    "ſtraße ı",
    "reverſal",
    "XFER TO",
    "XFER\tTO 7",
    "xfer  to  007x",
    "XFER TO ７",
    '"DATE": 1.5,',
    "|",
    "1.5|",
    "LONG " + "tail " * 500,
]
EDGE_CASE_CHEQUES = [
    None,
    "N/A",
    "",
    "873",
    "000873",
    "873.0",
    " 873 ",
    "873.00",
    "0",
    "000",
    "0.0",
    "873\n",
    "８",
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    0.004,
    0.005,
    1.005,
    2.675,
    -250.75,
    0.0001,
    0.001,
    2.5e-4,
    9999999.99,
    1e7,
    12345678.9,
    -1.5e9,
    1e16,
    2e23,
]
EDGE_CASE_AMOUNT_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    " nAn ",
    "nil",
    "-",
    ".",
    "1.",
    ".5",
    "+5",
    "-0",
    " 12.5 ",
    "\t5",
    "5\n",
    "1e3",
    "1.2E+03",
    "1e999",
    "1e-400",
    "Infinity",
    "1d",
    "0x10",
    "1_0",
    "１２",
    "1,234.50",
    "1,234.50/-",
    "Rs. 500",
    "Rs. 5.00",
    "Rs. -5",
    "(75.00)",
    "1.2.3",
    "0.005",
    "-0.005",
    "10000000",
    "12345678.9",
    "0.0001",
    "2e23",
    "99999999999999999",
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    " ",
    "junk",
    "2025-02-30",
    "2025-3-5",
    "2025-03-09 02:30:00",
    "2025-03-05T23:59:59.9999999",
    "2025-03-05 10:11",
    "2025-03-05 24:00:00",
    "2025-03-05 10:11:12Z",
    "2025-03-05 10:11:12.",
    "2025-03-05\n",
    "1969-12-31 23:59:59.5",
    "0001-01-01",
    "0000-01-01",
    "9999-12-31 23:59:59",
    "3/5/2025",
    "03/03/2025",
    "31/01/2025",
    "1/31/2025",
    "2/29/2025",
    "3/5/25",
    " 5-mAR-25 ",
    "31-Dec-99",
    "30-Feb-25",
    "5-March-25",
    "5-Xyz-25",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    '""',
    '" 12 "',
    '"12.75"',
    '"1e3"',
    '"\\t5"',
    '"NaN"',
    '"Infinity"',
    '"1,234.50"',
    '"2024-11-01"',
    "0",
    "-1.5",
    "873.0",
    "1728398944",
    "1728398944642000000",
    "253402300799999",
    "253402300800000",
    "-62135596800000",
    "-62135596800001",
    '{"a":[1,"b",null]}',
    "[]",
]
MALFORMED_PAYLOADS = [
    "{",
    "{bad",
    "junk",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"DATE": 1}]',
    "{'DATE': 1}",
    '{"DATE": NaN}',
    '{"DATE": 1,}',
    '{"DATE": 1} x',
    '{"DATE": 1}{"DATE": 2}',
    '{"DATE": 1},{"DATE": 2}',
    '{"DATE": 1}]',
    '{"DATE": 01.5}',
    '{"DATE": 1.}',
    '{"x": "a\tb"}',
    "\u00a0",
]
BENIGN_PAYLOADS = [
    None,
    "",
    " \n",
    "{}",
    ' { "meta" : {"DATE": 1.5, "test_data": 1} }\n',
    '{"date": 5, "": 1}',
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives: list, alternative_rate: float = 0.15):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def account(self) -> str:
        return self.mostly(self.choice(ACCOUNTS), ACCOUNTS[:1], 1 / 3)

    def amount(self) -> float:
        return self.mostly(
            self.randrange(1, 50_000) / 100,
            [20.0, 20.0, 50.0, 50.0, 100.0, 900_000.0],
            0.3,
        )

    def details(self, account: str) -> str | None:
        counterparty = ACCOUNTS[
            (ACCOUNTS.index(account) // 6 * 6 + self.randrange(7)) % 23
        ]
        narrations = [
            f"XFER TO {counterparty} REF 1",
            f"XFER FROM {counterparty}",
            " reversal CARD",
            "ATM NORTH 12",
        ]
        narrations += [
            f"CARD CORNER GROCERY AND BAKERY{suffix}" for suffix in ("", "S", " X")
        ]
        return self.mostly(self.choice(narrations), EDGE_CASE_DETAILS)

    def new_id(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))


def _generate_ledger_rows(
    rng: _RandomDataGenerator, size: int, edge_case_accounts: list
) -> list[tuple]:
    edge_case_dates = [
        None,
        utc(1970, 1, 1),
        utc(1969, 12, 31, 23, 59, 59, 999_500),
        utc(2024, 3, 1),
        utc(2022, 12, 31, 23),
    ]
    rows = []
    for _ in range(size):
        account, amount = rng.account(), rng.amount()
        date = utc(2024, 1, 1) + timedelta(
            days=rng.randrange(300), seconds=rng.choice([0, rng.randrange(86_400)])
        )
        amounts = [
            *rng.choice([(amount, 0.0), (0.0, amount)]),
            rng.randrange(-300, 500) / 4,
        ]
        values = (
            rng.mostly(date, edge_case_dates),
            rng.details(account),
            rng.choice(EDGE_CASE_CHEQUES),
        )
        rows.append(
            (
                rng.mostly(account, edge_case_accounts),
                *values,
                *[rng.mostly(a, EDGE_CASE_AMOUNTS) for a in amounts],
            )
        )
    rent_days = [utc(2024, month, 1 + month % 3, 9) for month in (1, 2, 3, 4, 6)]
    rows += [
        (a, day, "DEBIT Rent 7", "N/A", 700.0, 0.0, -1.0)
        for n, a in enumerate(ACCOUNTS)
        for day in rent_days[n:]
    ]
    duplicate_row = (
        ACCOUNTS[0],
        utc(2024, 3, 1),
        f"XFER TO {ACCOUNTS[1]}",
        "12",
        20.0,
        0.0,
        -5.0,
    )
    return [
        (rng.new_id(), *row) for row in rows + rows[:60] + [duplicate_row] * (size // 2)
    ]


def _generate_statement_cells(rng: _RandomDataGenerator, size: int) -> list[tuple]:
    rows, balance, start_date = [], 100, datetime(2025, rng.randrange(1, 7), 1)
    accounts = [rng.account(), rng.account()]
    for i in range(size):
        account, amount = accounts[2 * i // size], rng.randrange(1, 90)
        balance += amount
        date = rng.mostly(
            str(start_date + timedelta(hours=i)),
            EDGE_CASE_DATE_STRINGS,
            0.3 if size > 100 else 0.02,
        )
        amounts = [
            rng.mostly(cell, EDGE_CASE_AMOUNT_STRINGS)
            for cell in (None, str(amount), str(balance))
        ]
        if size // 3 < i < size // 2:
            amounts[2] = None
        text_fields = rng.details(account), rng.choice(EDGE_CASE_CHEQUES)
        rows.append(
            (
                rng.mostly(f"{account}'", EDGE_CASE_ACCOUNTS),
                date,
                *text_fields,
                date,
                *amounts,
                None,
            )
        )
    return rows


def _generate_statement_rows(rng: _RandomDataGenerator) -> list[tuple]:
    files = {
        f"in/01/s{number}.xlsx": _generate_statement_cells(rng, 30)
        for number in range(25)
    }
    files["in/01/big.xlsx"] = _generate_statement_cells(rng, 600)
    files["in/02/big.xlsx"] = files["in/01/big.xlsx"][:100] + _generate_statement_cells(
        rng, 10
    )
    files["in/02/s1.xlsx"] = files["in/01/s1.xlsx"]
    files["s1.xlsx"] = files["in/01/s1.xlsx"] + _generate_statement_cells(rng, 4)
    files["in/02/s2.xlsx"] = [("1", None, None, None, None, "nil", None, None, None)]
    for month, balance in enumerate(["10", "15", "25"], 1):
        files[f"in/03/m{month}.xlsx"] = [
            ("55", f"2025-0{month}-01", None, None, None, None, "5", balance, None)
        ]
    return [
        (path, 2 * i + 2, *row)
        for path, rows in files.items()
        for i, row in enumerate(rows)
    ]


def _generate_json_object(
    rng: _RandomDataGenerator, keys: list[str], step_ms: int
) -> str:
    account, amount = rng.account(), rng.amount()
    date_ms = (
        1_728_000_000_000
        + rng.choice([0, 1, 7, 8]) * 86_400_000
        + rng.randrange(16) ** 2 * step_ms
    )
    debit_credit = rng.choice([(amount, None), (None, amount), (amount, amount)])
    text_fields = rng.details(account), rng.choice(EDGE_CASE_CHEQUES)
    base_values = [
        rng.mostly(account, EDGE_CASE_ACCOUNTS),
        rng.mostly(date_ms, [date_ms + 1.75]),
        *text_fields,
        date_ms,
        *debit_credit,
        -amount,
        ".",
    ]
    members = [
        (key, rng.mostly(json.dumps(value), EDGE_CASE_JSON_VALUES, 0.05))
        for key, value in zip(keys, base_values)
    ]
    members = [member for member in members if rng.random() > 0.03]
    members += rng.mostly(
        [], [[(key, value)] for key in [*keys, "extra"] for value in ("null", "5")]
    )
    return "{" + ", ".join(f'"{key}": {value}' for key, value in members) + "}"


def _generate_topic_rows(
    rng: _RandomDataGenerator, payloads: list[str | None]
) -> list[tuple]:
    offsets, rows = dict.fromkeys(range(5), 10), []
    for i, payload in enumerate(payloads):
        partition = rng.mostly(rng.randrange(5), [0], 0.2)
        offsets[partition] += rng.mostly(1, [2, 100], 0.05)
        rows.append(
            (
                partition,
                offsets[partition],
                utc(2024, 10, 4) + timedelta(seconds=i // 4),
                payload,
            )
        )
    return rows


def _generate_transaction_messages(
    rng: _RandomDataGenerator, keys: list[str], step_ms: int
) -> list[tuple]:
    payloads = [_generate_json_object(rng, keys, step_ms) for _ in range(900)]
    duplicate_payload = json.dumps(
        {"Account No": ACCOUNTS[0], "DATE": 1_728_000_000_000, "WITHDRAWAL AMT": 50}
    )
    zero_payloads = ['{"DEPOSIT AMT": -0.0}', '{"DEPOSIT AMT": 0}']
    payloads += (
        payloads[:50]
        + [duplicate_payload] * 450
        + zero_payloads
        + MALFORMED_PAYLOADS
        + BENIGN_PAYLOADS
    )
    rng.shuffle(payloads)
    return _generate_topic_rows(rng, payloads)


def _generate_event_messages(rng: _RandomDataGenerator) -> list[tuple]:
    payloads = list(BENIGN_PAYLOADS)
    for i in range(900):
        event_time_ms = (
            1_728_000_000_000
            + i // 4 * 1000
            + rng.mostly(0, [-15_000, -16_000, -60_000, 20_000])
        )
        event = {
            "test_data": rng.mostly(i, [None, "11", 2.9, -2.9, 2_147_483_647]),
            "event_timestamp": rng.mostly(
                event_time_ms + 0.75,
                [None, str(event_time_ms), 0, -5, 10**18, 1e30],
                0.05,
            ),
        }
        payloads.append(json.dumps(event))
    return _generate_topic_rows(rng, payloads)


def _generate_record_files(rng: _RandomDataGenerator) -> dict[str, str]:
    keys = list(CELL_COLUMN_BY_HEADER.values())[:8]
    edge_case_elements = [
        "null",
        "0",
        '"end"',
        '"{\\"account_no\\": \\"1\\"}"',
        '""',
        "[{}]",
        "{}",
        "false",
    ]
    arrays = [
        [
            rng.mostly(_generate_json_object(rng, keys, 1), edge_case_elements)
            for _ in range(size)
        ]
        for size in (300, 40, 1, 0)
    ]
    contents = ["[\n" + ",\r\n\t".join(elements) + " ]\n" for elements in arrays]
    contents += [
        contents[1],
        contents[1][:-9],
        contents[2] + "[]",
        "",
        " ",
        "{}",
        '""',
        "[1,]",
        "[{}],[{}]",
        "[{}]]",
    ]
    contents += [f"[{payload}]" for payload in MALFORMED_PAYLOADS] + MALFORMED_PAYLOADS
    paths = ["_hidden/.export", "/rooted//export", "../outside", "a:b/c%20d+é*.json"]
    return dict(
        zip(
            paths + [f"exports/{number}.json" for number in range(len(contents))],
            contents,
        )
    )


def generate_sheets(seed: int = 0) -> dict[str, list]:
    """Return the header and rows of each readable workbook, keyed by path."""
    rng = _RandomDataGenerator(seed)
    column_order = [5, 0, 7, 1, 2]
    small_sheet = [HEADERS, *_generate_statement_cells(rng, 20)]
    return {
        "landing/big.xlsx": [HEADERS, *_generate_statement_cells(rng, 400)],
        "landing/day 1/é+%41.xlsx": [
            [*(row[i] for i in column_order), "BRANCH"] for row in small_sheet
        ],
        "landing/_old/.gaps.xlsx": [
            *small_sheet[:5],
            [],
            [None] * 9,
            [""],
            *small_sheet[5:],
        ],
        "landing/small.xlsx": small_sheet,
        "landing/small:copy.xlsx": small_sheet,
        "landing/header only.xlsx": [HEADERS],
    }


def _generate_statement_files(seed: int) -> dict[str, bytes]:
    files = {
        path: make_workbook(rows, shared=len(rows) < 100)
        for path, rows in generate_sheets(seed).items()
    }
    valid_xlsx = files["landing/small.xlsx"]
    corrupt_files = {
        "landing/cut.xlsx": valid_xlsx[:-40],
        "landing/Empty.xlsx": b"",
        "landing/empty too.xlsx": b"",
    }
    return {
        **files,
        **corrupt_files,
        "landing/LOUD.XLSX": valid_xlsx,
        "landing/small.xlsx.tmp": valid_xlsx,
        "landing/note.txt": b"hi",
    }


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    warehouse, staging = _generate_ledger_rows(
        rng, 1200, [None, ""]
    ), _generate_ledger_rows(rng, 500, EDGE_CASE_ACCOUNTS)
    staging += [
        (*row[:5], rng.mostly(row[5], EDGE_CASE_AMOUNTS), *row[6:])
        for row in warehouse[:200]
    ]
    streamed_fields = (ACCOUNTS[0], utc(2024, 10, 4), "ATM", "N/A")
    staging += [
        (rng.new_id(), *streamed_fields, amount, 0.0, 1.0)
        for amount in (20.0, 50.0, 100.0)
    ]

    def to_naive_datetime(
        date: datetime | None, offset_hours: int = 0
    ) -> datetime | None:
        return date and date.replace(tzinfo=None) + timedelta(hours=offset_hours)

    categories = ["rent", "food", "Food", "cash", None]
    return {
        "statement_files": [
            (path, utc(2025, 8, 1), content)
            for path, content in _generate_statement_files(seed).items()
        ],
        "statement_rows": _generate_statement_rows(rng),
        "staging_transactions": staging,
        "warehouse_transactions": warehouse,
        "transaction_labels": [
            (rng.choice(staging)[0], rng.choice(categories)) for _ in range(1500)
        ],
        "record_files": [
            (path, utc(2025, 9, 1), content)
            for path, content in _generate_record_files(rng).items()
        ],
        "transaction_messages": _generate_transaction_messages(
            rng, HEADERS[:8], 120_000
        ),
        "statement_messages": _generate_transaction_messages(rng, HEADERS, 0),
        "event_messages": _generate_event_messages(rng),
        "streamed_transactions": [
            (
                row[1],
                to_naive_datetime(row[2]),
                *row[3:5],
                to_naive_datetime(row[2], len(row[4] or "") * 9 - 30),
                *row[5:],
            )
            for row in staging
        ],
        "keyed_ledger": [
            (f"2024-10-0{day} 00:00:00", account, "stored", None, 1.0, None, math.nan)
            for day in (3, 4)
            for account in [*ACCOUNTS, "", " 0012-34' "]
        ],
        "amount_updates": [
            (
                3 * seq,
                rng.choice(["a", "a", "A", "a ", "", "id1"]),
                rng.choice(EDGE_CASE_AMOUNTS),
            )
            for seq in rng.sample(range(-100, 200), 300)
        ],
    }


def write(output_dir: Path, seed: int = 0) -> str:
    for name, rows in generate_tables(seed).items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
