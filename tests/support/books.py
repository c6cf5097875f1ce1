"""Generators for complete input datasets. All data, including the corrupted text, is synthetic test data."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import schemas
from tillwatch.sources.inputs import ALL_INPUTS

# Boundary cases: month ends, a leap day, a year end, the end of the night window, and New York's DST gap.
HOT_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 6),
    datetime(2024, 12, 1),
]
ACCOUNTS = [7] * 10 + [None, None, -3, *range(10, 27)]
MERCHANTS = [
    *["Corner Shop"] * 6,
    " corner SHOP ",
    "Café Éclair",
    "CAFÉ ÉCLAIR",
    '"Odd", \\ Sons\\',
    "Two\nLines",
    "N/A",
    "n/a",
    "",
    None,
]
AMOUNTS = [
    None,
    -20.0,
    0.0,
    0.99,
    1.0,
    5.0,
    5.0,
    5.0,
    9.99,
    15.0,
    15.0,
    15.01,
    70.0,
    500.0,
    999.99,
    1000.0,
    1999.99,
    2000.0,
    2000.01,
]
ARRIVAL_DELAY_HOURS = [-1, 0, 0, 1, 48, 2000, 7000]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-3-5 10:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05T10:00:00Z",
    "2024-03-05 10:00:00\n",
]


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table in ALL_INPUTS:
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, table.path(data_dir))
    return str(data_dir)


def write_skewed_dataset(data_dir, num_rows=1500, seed=1):
    """Write a small dataset with a third of the rows on one account and many ties, nulls and boundary values."""
    rng = random.Random(seed)
    posted_rows = [
        _random_transaction(rng, f"T{i:04d}")
        for i in rng.sample(range(num_rows), num_rows)
    ]
    transaction_ids = [row["transaction_id"] for row in posted_rows]
    raw_rows = _with_duplicates(
        rng, [_random_raw_row(rng, num_rows) for _ in range(num_rows)]
    )
    return write_tables(
        data_dir,
        posted_transactions=posted_rows,
        raw_transactions=raw_rows,
        raw_csv_lines=_random_csv_lines(rng, raw_rows),
        amended_transactions=_with_duplicates(
            rng,
            [
                {
                    "amendment_id": amendment_id,
                    "is_void": rng.random() < 0.3,
                    **_random_transaction(
                        rng, rng.choice([*transaction_ids[:60], *"ABCDEFGH"])
                    ),
                }
                for amendment_id in range(120)
            ],
        ),
        fraud_reviews=[
            {
                "transaction_id": row["transaction_id"],
                "opened_on": (row["txn_time"] or row["landed_at"]).date()
                + timedelta(rng.choice([-1, 0, 5, 30, 31])),
                "confirmed_fraud": rng.choice([True, False, False, False, None]),
            }
            for row in rng.sample(posted_rows, num_rows // 10)
        ],
        account_pool=[
            {
                **_random_candidate(rng),
                "account_number": account_number,
                "current_balance": rng.choice([200.0, 2015.0]),
                "usage_weight": rng.choice([1.5, 5.0]),
            }
            for account_number in [7, -3, *range(18, 31)]
        ],
        account_intake=_with_duplicates(
            rng, [{"intake_id": i, **_random_candidate(rng)} for i in range(150)]
        ),
        merchant_rules=[
            _random_merchant_rule(rng, rule_id)
            for rule_id in rng.sample(range(100), 14)
        ],
        country_currencies=[
            {"country": country, "currency": currency}
            for country, currency in [
                ("UK", "GBP"),
                ("UK", "GBP"),
                ("Usa", "usd "),
                (" USA", "XUS"),
                ("Île", "EUR"),
            ]
        ],
        home_cities=[{"city": city} for city in ("Northtown", "Southtown", "Westtown")],
        payee_transfers=_with_duplicates(
            rng,
            [
                {
                    **_random_transaction(rng, None),
                    "transfer_id": i,
                    "payee_account": rng.choice([None, 7, 18, 99, 99]),
                }
                for i in range(600)
            ],
        ),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_transaction(rng, transaction_id):
    offset_minutes = rng.choice([rng.randint(-6, 6), 5 * rng.randint(-20, 20)])
    jitter = timedelta(milliseconds=rng.choice([0, 0, 0, 0, 1, 999, 1000, -1]))
    txn_time = rng.choice(HOT_TIMESTAMPS) + timedelta(minutes=offset_minutes) + jitter
    return {
        "transaction_id": transaction_id,
        "account_number": rng.choice(ACCOUNTS),
        "txn_time": None if rng.random() < 0.02 else txn_time,
        "txn_type": rng.choice(
            ["Payment"] * 9
            + ["Deposit", "Deposit", "Withdrawal", "Transfer", "payment", "N/A", None]
        ),
        "opening_balance": rng.choice([None, 5.0, 100.1, 95.1, 95.1]),
        "amount": rng.choice(AMOUNTS),
        "closing_balance": rng.choice([None, 0.0, 100.1, 95.1, 95.11]),
        "status": rng.choice(
            ["COMPLETED"] * 4
            + ["DECLINED"] * 3
            + ["completed", "Declined", "N/A", None]
        ),
        "transaction_mode": rng.choice(
            ["ONLINE"] * 4 + ["online", "CHIP", "N/A", None]
        ),
        "category": rng.choice(
            [
                "Food",
                "Food",
                "FOOD ",
                "cash withdrawal",
                "Other",
                "N/A",
                "n/a",
                "",
                None,
            ]
        ),
        "channel": rng.choice(["POS", "POS", " pos", "WEB", "N/A", None]),
        "merchant_name": rng.choice(MERCHANTS),
        "txn_location": rng.choice(
            ["Northtown", "NORTHTOWN ", "south-town on\tsea", "", "N/A", "n/a", None]
        ),
        "country": rng.choice(
            ["UK"] * 8 + ["uk", " UK", "USA", "usa", "ÎLE", "île", "N/A", "", None]
        ),
        "currency": rng.choice(["GBP", "GBP", " gbp", "USD", "EUR", "N/A", None]),
        "landed_at": txn_time
        + timedelta(hours=rng.choice(ARRIVAL_DELAY_HOURS))
        + rng.choice([timedelta(), jitter]),
    }


def _random_raw_row(rng, num_ids):
    malformed_ids = [
        None,
        "",
        " ",
        "N/A",
        f" R{rng.randrange(num_ids)}",
        f"r{rng.randrange(num_ids)}",
    ]
    row = _random_transaction(
        rng, rng.choice(malformed_ids + [f"R{rng.randrange(num_ids)}"] * 8)
    )
    txn_time = row["txn_time"] or row["landed_at"]
    formatted_times = [
        f"{txn_time:%Y-%m-%d %H:%M:%S}",
        f" {txn_time:%Y-%m-%d %H:%M:%S} ",
        txn_time.isoformat(timespec="milliseconds") + "Z",
    ]
    row["txn_time"] = rng.choice(BAD_TIMES if rng.random() < 0.1 else formatted_times)
    row["amount"] = rng.choice([row["amount"]] * 6 + [2.675, -0.125, 1999.995, 1e-7])
    return row


def _random_csv_lines(rng, raw_rows):
    paths = [
        "2024_01/a.csv",
        "2024_01/b.csv",
        "2024_02/a.csv",
        "2024_02/a.csv.bak",
        "2024_02/held/a.csv",
        "a.csv",
    ]
    lines_by_path = {path: [",".join(schemas.RAW.names)] for path in paths}
    for row in raw_rows[:400]:
        fields = [row[name] for name in schemas.RAW.names]
        fields[rng.choice([1, 4, 5])] = rng.choice(
            [
                "ten",
                " 12 ",
                "+5",
                "1e3",
                "1e999",
                "NaN",
                "1d",
                "1.5",
                ".5",
                "9" * 20,
                "",
            ]
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            rng.choice([fields] * 8 + [fields[:14], [*fields, ""], []])
        )
        lines_by_path[rng.choice(paths)].append(buffer.getvalue().replace("\n", " "))
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _random_candidate(rng):
    return {
        "account_number": rng.choice([None, *range(15, 45)]),
        "current_balance": rng.choice(
            [None, 199.999, 200.0, 200.0, 2015.0, 5000.0, 5000.001]
        ),
        "usage_weight": rng.choice(
            [None, None, None, 0.99, 1.0, 3.0, 4.0, 5.0, 10.0, 10.01]
        ),
        "home_city": rng.choice(
            [None, None, "Northtown", " northtown", "Southtown", "", "N/A"]
        ),
    }


def _random_merchant_rule(rng, rule_id):
    return {
        "rule_id": rule_id,
        "merchant_pool": rng.choice(["uk", "global", "global", "intl"]),
        "merchant_name": rng.choice(
            ["Corner Shop", "CORNER SHOP ", "café éclair", "Cafe Eclair", "Two\nLines"]
        ),
        "min_amount": rng.choice([1.0, 15.0, 70.0]),
        "max_amount": rng.choice([499.99, 500.0, 2000.0]),
        "category": rng.choice(["Food ", "Travel"]),
        "channel": rng.choice(["Pos", "Web"]),
        "transaction_mode": rng.choice(["Online", "Online", "Chip"]),
    }
