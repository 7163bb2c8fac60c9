"""The ledger's rules restated in DuckDB SQL, as parts for the `sql` module of each package.

Those modules say in plain single-machine SQL what each query returns, and the tests compare the two.
"""

EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def cents(amount: str) -> str:
    return f"coalesce(TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(18,2)), 0)"


def digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def number(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND isfinite({value}) THEN {value} END"


def is_blank(text: str) -> str:
    return f"coalesce(lower(trim({text}, ' ')) IN ('', 'nan'), true)"


def is_bad_amount(text: str) -> str:
    return f"({number(text)} IS NULL AND NOT {is_blank(text)})"


def parse_money(text: str) -> str:
    figure = rf"regexp_extract(replace({text}, ',', ''), '\d+(\.\d+)?')"
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN {number(text)}
        ELSE if(regexp_matches({text}, '^\D*[(-]'), -1, 1) * {number(figure)} END"""


def legacy_scrub(amount: str) -> str:
    """The legacy scrub: a double's shortest scientific form, less all but its digits and its point."""
    forms = f"list_transform(range(1, 17), lambda n: format('{{:.' || n || 'e}}', abs({amount})))"
    shortest = (
        f"list_filter({forms}, lambda form: CAST(form AS DOUBLE) = abs({amount}))[1]"
    )
    return f"""CASE WHEN {amount} = 0 OR (abs({amount}) >= 0.001 AND abs({amount}) < 1e7) THEN abs({amount})
        WHEN isfinite({amount}) THEN CAST(regexp_replace({shortest}, 'e[+-]0*', '') AS DOUBLE) END"""


def to_utc(instant: str) -> str:
    return f"timezone('UTC', {instant})"


def parse_date(cell: str) -> str:
    text = f"trim({cell}, ' ')"
    return rf"""CASE
        WHEN regexp_matches({text}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN TRY_CAST({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        WHEN regexp_full_match({text}, '\d\d?-[A-Za-z]{{3}}-\d\d')
            THEN try_strptime(regexp_replace({text}, '(\d\d)$', '20\1'), '%d-%b-%Y') END"""


def is_valid_json(text: str) -> str:
    """DuckDB also accepts NaN, infinities and trailing commas, so those are looked for outside strings."""
    skeleton = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"coalesce(json_valid({text}) AND NOT regexp_matches({skeleton}, '(?i)nan|inf|,\s*[\]}}]'), false)"


def json_type(text: str) -> str:
    return f"json_type(CASE WHEN {is_valid_json(text)} THEN {text} END)"


def json_members(topic: str) -> str:
    """The last `type` and `text` of each top-level key of each message that is a JSON object."""
    return f"""(
        SELECT topic_partition, topic_offset, appended_at, member.key,
               arg_max(member.type, member.id) AS type, arg_max_null(member.value ->> '$', member.id) AS text
        FROM {topic}, json_each(CASE WHEN {json_type("payload")} = 'OBJECT' THEN payload END) AS member
        GROUP BY ALL)"""


def json_objects(topic: str) -> str:
    """The messages that are JSON objects, with a map `f` of their fields as text."""
    return f"""(
        SELECT * FROM (FROM {topic} WHERE {json_type("payload")} = 'OBJECT') LEFT JOIN (
            SELECT topic_partition, topic_offset, map(list(key), list(text)) AS f
            FROM {json_members(topic)} GROUP BY ALL) USING (topic_partition, topic_offset))"""


def field_number(key: str) -> str:
    return number(f"f['{key}']")


def field_integer(key: str) -> str:
    plain = rf"regexp_extract(f['{key}'], '^ *([+-]?\d+)\.?\d* *$', 1)"
    return f"if({plain} <> '', TRY_CAST({plain} AS BIGINT), TRY_CAST(trunc({field_number(key)}) AS BIGINT))"


def field_time(key: str) -> str:
    milliseconds = field_integer(key)
    return f"epoch_ms(CASE WHEN {milliseconds} BETWEEN -62135596800000 AND 253402300799999 THEN {milliseconds} END)"


SINK_COLUMNS = """account_no, transaction_date, transaction_details, chq_no, value_date,
    withdrawal_amt, deposit_amt, balance_amt"""

DECODED_TRANSACTIONS = f"""(
    SELECT topic_partition, topic_offset, appended_at, trim(f['Account No'], ' ') AS account_no,
           {field_time("DATE")} AS transaction_date, f['TRANSACTION DETAILS'] AS transaction_details,
           f['CHQ.NO.'] AS chq_no, {field_time("VALUE DATE")} AS value_date,
           coalesce({field_number("WITHDRAWAL AMT")}, 0) AS withdrawal_amt,
           coalesce({field_number("DEPOSIT AMT")}, 0) AS deposit_amt,
           {field_number("BALANCE AMT")} AS stated_balance, coalesce(stated_balance, 0) AS balance_amt
    FROM {json_objects("transaction_messages")})"""

VALID_STATEMENTS = f"""(
    SELECT * EXCLUDE (payload), f['Account No'] AS account_no, {field_integer("DATE")} AS date_ms,
           f['TRANSACTION DETAILS'] AS transaction_details, f['CHQ.NO.'] AS chq_no,
           {field_integer("VALUE DATE")} AS value_date_ms, {field_number("WITHDRAWAL AMT")} AS withdrawal_amt,
           {field_number("DEPOSIT AMT")} AS deposit_amt, {field_number("BALANCE AMT")} AS balance_amt,
           f['.'] AS dot_mark
    FROM {json_objects("statement_messages")}
    WHERE (f['DATE'] IS NULL) = (date_ms IS NULL) AND (f['VALUE DATE'] IS NULL) = (value_date_ms IS NULL)
      AND (f['WITHDRAWAL AMT'] IS NULL) = (withdrawal_amt IS NULL)
      AND (f['DEPOSIT AMT'] IS NULL) = (deposit_amt IS NULL)
      AND (f['BALANCE AMT'] IS NULL) = (balance_amt IS NULL))"""

KEYED_WRITES = f"""(
    SELECT strftime({field_time("DATE")}, '%Y-%m-%d %H:%M:%S') AS transaction_date,
           trim(account_no, ' ') AS account_number, transaction_details, chq_no, withdrawal_amt, deposit_amt,
           balance_amt, row_number() OVER (
               PARTITION BY transaction_date, account_number
               ORDER BY appended_at DESC, topic_partition DESC, topic_offset DESC) = 1 AS is_last
    FROM {VALID_STATEMENTS} WHERE transaction_date IS NOT NULL AND account_number <> '')"""

VALIDATED_ROWS = f"""(
    SELECT *, {parse_date("transaction_date")} AS parsed_at,
           list_filter([
               CASE WHEN {is_bad_amount("withdrawal_amt")} THEN ['withdrawal_amt', withdrawal_amt] END,
               CASE WHEN {is_bad_amount("deposit_amt")} THEN ['deposit_amt', deposit_amt] END,
               CASE WHEN {is_bad_amount("balance_amt")} THEN ['balance_amt', balance_amt] END
           ], lambda cell: cell IS NOT NULL) AS bad
    FROM statement_rows)"""

LEDGER_FACTS = f"""(
    SELECT *, {cents("withdrawal_amount")} AS withdrawn, {cents("deposit_amount")} AS deposited,
           CASE WHEN transaction_date > {EPOCH} THEN CAST({to_utc("transaction_date")} AS DATE) END AS day,
           CAST(date_trunc('month', day) AS DATE) AS month_start,
           nullif(nullif(upper(array_to_string(regexp_extract_all(transaction_details, '[A-Za-z]+'), ' ')), ''),
                  'NAN') AS narration
    FROM warehouse_transactions)"""

BOOKED_FACTS = f"(FROM {LEDGER_FACTS} WHERE account_number <> '' AND day IS NOT NULL)"

BATCH_SIGNATURE = f"""{{
    account_number: coalesce({digits("account_number")}, ''),
    transaction_date: to_timestamp(coalesce(floor(epoch(transaction_date)), 0)),
    withdrawal_amount: {cents("withdrawal_amount")}, deposit_amount: {cents("deposit_amount")}}}"""

STREAM_SIGNATURE = f"""{{
    account_number: coalesce({digits("account_no")}, ''),
    transaction_date: to_timestamp(coalesce(floor(epoch(transaction_date)), 0)),
    withdrawal_amount: {cents("withdrawal_amt")}, deposit_amount: {cents("deposit_amt")}}}"""
