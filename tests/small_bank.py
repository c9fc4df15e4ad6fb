"""Minimal dataset of three accounts and four postings, with a hand-computed expected report."""

from datetime import date

from tallyhouse import schemas
from tests.support import make_df, jan

TABLES = {
    schemas.ACCOUNTS: [
        (jan(1), jan(31), 1, "30102810000000000001", "А", 34, "643"),
        (jan(1), jan(31), 2, "30111810000000000002", "П", 34, "810"),
        (jan(1), jan(31), 3, "30102840000000000003", "А", 35, "840"),
    ],
    schemas.SNAPSHOTS: [
        (jan(0), 1, 34, 1000),
        (jan(0), 2, 34, 500),
        (jan(0), 3, 35, 10),
    ],
    schemas.POSTINGS: [
        (jan(9), 2, 1, 100, 100),
        (jan(9), 1, 3, 114, 2),
        (jan(10), 3, 2, 1, 58),
        (jan(10), 99, 1, 7, 7),
    ],
    schemas.CURRENCIES: [
        (34, jan(0), None, "643", "RUB"),
        (35, jan(0), None, "840", "USD"),
    ],
    schemas.RATES: [(jan(0), jan(9), 35, 57, "840"), (jan(10), jan(31), 35, 58, "840")],
    schemas.CHART_OF_ACCOUNTS: [
        {
            "chapter": "А",
            "ledger_account": n,
            "characteristic": "А",
            "start_date": date(2008, 1, 1),
        }
        for n in (30102, 30111)
    ],
}

# Opening balance, debit turnover, credit turnover and closing balance, each split into ruble,
# foreign currency and total amounts.
EXPECTED_REPORT = {
    ("30102", "А"): [1000, 570, 1570, 107, 2, 109, 114, 58, 172, 993, 638, 1631],
    ("30111", "П"): [500, None, 500, 58, None, 58, 100, None, 100, 542, None, 542],
}


def collect_report_amounts(report_df) -> dict:
    return {
        (row.ledger_account, row.characteristic): [
            row[name] for name in schemas.REPORT_AMOUNTS
        ]
        for row in report_df.collect()
    }


def store(warehouse) -> None:
    warehouse.create(
        {spec: make_df(warehouse.spark, spec, rows) for spec, rows in TABLES.items()}
    )
