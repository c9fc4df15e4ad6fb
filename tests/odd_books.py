"""Synthetic bank dataset covering the data quality issues that the table schemas allow.

All data, including the corrupted extract lines and the log messages, is generated for testing.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse import schemas
from tallyhouse.sources import dataset, extracts
from tests.support import jan

HOUSE_ACCOUNT = 7
ACCOUNT_KEYS = [-5, 0, 2**62, *range(1, 58)]
CURRENCY_CODES = {1: "643", 2: "840", 3: "007", 4: "81 ", 5: "810"}
ACCOUNT_PREFIXES = (
    ["30102"] * 6
    + ["40702"] * 4
    + ["01234", "99999", "3010", "3010x", "+1234", "３０１０２"]
)
INVALID_ACCOUNT_TYPES = ["A", "а", " ", "", ";", '"', "\n", "\r"]
MALFORMED_VALUES = [
    "",
    '"x',
    '"x"y',
    "1,5",
    "1e3",
    " 1",
    "9" * 21,
    "2018-02-30",
    "30.02.2018",
    ";;",
]
FAR_FUTURE_DATES = [date(2099, 12, 31), date(2099, 12, 31), date(9999, 12, 30)]


def tables() -> dict:
    random = Random(20180101)
    detail_tables = {
        schemas.POSTINGS: postings(random, 1800),
        schemas.SNAPSHOTS: _generate_snapshots(random),
        schemas.ACCOUNTS: _generate_accounts(random),
        schemas.CURRENCIES: _generate_currencies(random),
        schemas.RATES: _generate_rates(random),
        schemas.CHART_OF_ACCOUNTS: _generate_chart_of_accounts(random),
    }
    lines = _generate_deliveries(random, detail_tables)
    text_extracts = (
        schemas.POSTINGS.name,
        schemas.SNAPSHOTS.name,
        schemas.ACCOUNTS.name,
        "notes",
    )
    log_rows = _generate_log_rows(random)
    return detail_tables | {
        dataset.TEXT_LINES: [
            (*line[:4], line[4].decode()) for line in lines if line[1] in text_extracts
        ],
        dataset.BYTE_LINES: [line for line in lines if line[1] not in text_extracts],
        dataset.RUN_LOG: log_rows,
        dataset.LEGACY_RUN_LOG: [entry[:6] for entry in log_rows[:20]],
    }


def postings(random: Random, count: int) -> list[tuple]:
    rows = []
    while len(rows) < count:
        day = jan(random.choice([9, 9, 31, 90, *random.sample(range(-10, 96), 30)]))
        credit_account = (
            HOUSE_ACCOUNT if random.random() < 0.33 else _pick_posting_account(random)
        )
        debit_account = _pick_posting_account(random)
        credit_amount = _amount(random)
        debit_amount = credit_amount if random.random() < 0.8 else _amount(random)
        rows += [
            (day, credit_account, debit_account, credit_amount, debit_amount)
        ] * random.choice([1] * 12 + [2, 5])
        if random.random() < 0.1:
            reversal = (
                day + timedelta(random.randint(-2, 7)),
                debit_account,
                credit_account,
                debit_amount,
                credit_amount,
            )
            rows += [reversal] * random.randint(1, 3)
    random.shuffle(rows)
    return rows


def _pick_posting_account(random: Random) -> int:
    return random.choice(ACCOUNT_KEYS[: random.choice([12, 54])])


def _amount(random: Random) -> Decimal | None:
    base_amount = Decimal(random.randint(1, 10 ** random.randint(1, 14))).scaleb(-8)
    return random.choice(
        [base_amount] * 12
        + [-base_amount, None, Decimal(0), Decimal(100), base_amount * 1001]
    )


def _generate_snapshots(random: Random) -> list[tuple]:
    return [
        (jan(day), key, random.choice([key % 5 + 1] * 5 + [2, None]), _amount(random))
        for key in ACCOUNT_KEYS
        for day in random.choice(
            [[0]] * 4 + [[], [-20], [15], [-9, 0, 9], [0, 20, 60, 95]]
        )
    ]


def _generate_accounts(random: Random) -> list[tuple]:
    rows = []
    for key in ACCOUNT_KEYS[:10] + ACCOUNT_KEYS[11:]:
        starts = [
            random.choice([-400, -400, -400, 1, 2]),
            *random.sample(range(3, 95), key % 6),
        ]
        for start in starts:
            end = random.choice(
                [
                    *FAR_FUTURE_DATES,
                    *(jan(start + random.randint(-2, 45)) for _ in starts),
                ]
            )
            end = random.choice([end, *FAR_FUTURE_DATES]) if start < 0 else end
            prefix = ACCOUNT_PREFIXES[
                random.choice([key] * 5 + [start]) % len(ACCOUNT_PREFIXES)
            ]
            account_number = (
                prefix if len(prefix) < 5 else f"{prefix}810{key % 48:012d}"
            )
            char_type = random.choice(
                ["АП"[key % 2]] * 7 + ["А", "П", random.choice(INVALID_ACCOUNT_TYPES)]
            )
            currency = random.choice([key % 5 + 1] * 7 + [2, 9])
            currency_code = CURRENCY_CODES.get(random.choice([currency] * 7 + [5]), "7")
            rows.append(
                (
                    jan(start),
                    end,
                    key,
                    account_number,
                    char_type,
                    currency,
                    currency_code,
                )
            )
    inactive_accounts = enumerate(INVALID_ACCOUNT_TYPES, 100)
    return rows + [
        (jan(0), jan(99), key, "30102", invalid_type, 1, "643")
        for key, invalid_type in inactive_accounts
    ]


def _generate_currencies(random: Random) -> list[tuple]:
    return [
        (
            key,
            jan(day),
            random.choice([None, jan(day + 20)]),
            code,
            random.choice(["QAa", None]),
        )
        for key, code in [*CURRENCY_CODES.items(), (6, None)]
        for day in random.sample(range(-30, 30), 2)
    ]


def _generate_rates(random: Random) -> list[tuple]:
    rows = []
    for currency in (2, 3, 9):
        for start in {0, 9, *random.sample(range(-15, 95), 30)}:
            end = random.choice(
                [jan(start + random.randint(-1, 9))] * 20 + [None, date.max]
            )
            rate = Decimal(random.randint(1, 99 * 10**8)).scaleb(-8)
            rate = random.choice([rate] * 8 + [None, Decimal(0), Decimal("0.5")])
            rows.append((jan(start), end, currency, rate, random.choice(["007", None])))
    return rows


def _generate_chart_of_accounts(random: Random) -> list[dict]:
    return [
        {
            "chapter": random.choice(["А", "Б", None, "", ";"]),
            "section_number": random.choice([3, 4, None]),
            "ledger1_account": random.choice([ledger_account // 100, None]),
            "ledger_account": ledger_account,
            "ledger_account_name": random.choice(
                ['Счета "лоро"; прочие ', "Касса", None]
            ),
            "is_loan": random.choice([1, None]),
            "start_date": jan(start),
            "end_date": random.choice([None, jan(start + 30)]),
        }
        for ledger_account in (30102, 40702, 1234, 3010)
        for start in random.sample([-300, 10, 40, 70], 2)
    ]


def _generate_deliveries(random: Random, detail_tables: dict) -> list[tuple]:
    """Generate raw delivery lines. Deliveries 1 and 4 are valid, 2 has malformed lines from the
    accounts extract onward, 3 has them in every extract, 6 is missing the postings extract,
    and 7 contains no loadable extracts."""
    generators = [
        _generate_snapshots,
        lambda r: postings(r, 150),
        _generate_accounts,
        _generate_currencies,
        _generate_rates,
        _generate_chart_of_accounts,
    ]
    lines = [(7, "notes", 1, 1, b"NOTE")]
    for delivery_no in (1, 2, 3, 4, 6):
        for index, (extract, generate_rows) in enumerate(
            zip(extracts.ALL_EXTRACTS, generators)
        ):
            if (delivery_no, extract) == (6, extracts.POSTINGS):
                continue
            inject_errors = delivery_no == 3 or (delivery_no == 2 and index >= 2)
            for file_no in (1, 2, 10):
                rows = generate_rows(random) + detail_tables[extract.table][file_no::3]
                file_lines = _generate_extract_lines(
                    random,
                    extract,
                    random.choices(rows, k=len(rows) // 2),
                    inject_errors,
                )
                numbered_lines = enumerate(
                    file_lines, 2 if inject_errors and file_no == 10 else 1
                )
                lines += [
                    (delivery_no, extract.name, file_no, *line)
                    for line in numbered_lines
                ]
    random.shuffle(lines)
    return lines


def _generate_extract_lines(
    random: Random, extract: extracts.ExtractSpec, rows: list, inject_errors: bool
) -> list[bytes]:
    names = [field.name for field in extract.fields] + ["remark"]
    random.shuffle(names)
    header = [name.upper() for name in names + names[:1]]
    lines = [";".join(_quote_csv_field(random, name) for name in header).encode(), b""]
    for row in rows:
        values = row if isinstance(row, dict) else dict(zip(extract.table.columns, row))
        values = {"remark": random.choice([None, 'a;"b" ']), **values}
        cells = [
            _quote_csv_field(random, _text(random, values.get(name), extract))
            for name in names
        ]
        if inject_errors and random.random() < 0.5:
            cells[random.randrange(len(cells))] = random.choice(MALFORMED_VALUES)
        line = ";".join(cells).rstrip(random.choice(["", ";"])).encode(extract.encoding)
        is_bytes = extract in (extracts.CURRENCIES, extracts.RATES, extracts.CHART)
        lines.append(
            line + b"\x81"
            if inject_errors and is_bytes and random.random() < 0.2
            else line
        )
    return lines


def _text(random: Random, value: object, extract: extracts.ExtractSpec) -> str:
    if isinstance(value, date):
        width = random.choice([1, 2])
        text = extract.date_format.replace("yyyy", str(value.year))
        return text.replace("M", f"{value.month:0{width}}").replace(
            "d", f"{value.day:0{width}}"
        )
    if isinstance(value, Decimal):
        return f"{value:.8f}" + random.choice(["", "5", "49"])
    return "" if value is None else str(value) or "?"


def _quote_csv_field(random: Random, text: str) -> str:
    needs_quotes = ";" in text or text.startswith('"') or random.random() < 0.2
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_log_rows(random: Random) -> list[tuple]:
    rows = []
    for log_id in random.sample(range(1000), 300):
        start = datetime(2018, 3, 24) + timedelta(minutes=20 * random.randrange(200))
        end = start + timedelta(microseconds=random.randint(-(10**7), 10**9))
        rows.append(
            (
                log_id,
                start,
                random.choice([end] * 5 + [start, None]),
                random.choice([random.randrange(1000), None]),
                random.choice(["success"] * 4 + ["error"] * 3 + ["ERROR", None]),
                random.choice([None, "", f" line one\nline {log_id} "]),
                random.choice(["ds.a"] * 5 + ["ds.b", "DS.B", None]),
                random.choice(["python script", None]),
            )
        )
    return rows
