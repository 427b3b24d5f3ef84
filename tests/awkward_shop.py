"""A small synthetic shop dataset for testing edge cases.

Values are sampled from short lists of edge cases, so nulls, ties, duplicates and boundary values
are common. The data is skewed: one guest account has a third of all activity.
"""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from lapsewatch import schemas

GUEST_CUSTOMER_ID = 4_000_000_001
CLOSED_ACCOUNT_IDS = [901, 902]

_TICK = timedelta(microseconds=1)
_BOUNDARIES = [
    datetime(2017, 1, 1),
    datetime(2016, 12, 2),
    datetime(2016, 12, 1),
    datetime(2016, 11, 1),
    datetime(2016, 10, 16),
    datetime(2016, 10, 3),
    datetime(2016, 10, 1),
    datetime(2016, 7, 1),
    datetime(2016, 2, 21),
    datetime(2016, 1, 2),
    datetime(2016, 1, 1),
    datetime(2015, 6, 15, 18, 30),
    datetime(2015, 1, 1),
    datetime(1969, 12, 31, 12),
]
_OFFSETS = [
    timedelta(0),
    timedelta(0),
    _TICK,
    -_TICK,
    *(timedelta(-d) for d in (7, 30, 60)),
]
_TEXTS = ["GB", "gb", "GB ", "", "é", "é", '"quoted', "\U0001f61e", "～", "null", None]
_PRICES = [
    None,
    *map(Decimal, ("0.10", "0.10", "0.00", "-0.10", "19.99", "1234567.89")),
]
_PROBABILITIES = [
    None,
    float("nan"),
    -0.1,
    1.1,
    0.0,
    1.0,
    0.07,
    0.1,
    0.29,
    0.3,
    0.57,
    0.575,
    0.99,
]

# Deliberately malformed fields, and valid values at the limits of their column types.
_EDGE_CASE_FIELDS = [
    "",
    r"\N",
    r"\n",
    "NULL",
    " 7",
    "7 ",
    "+7",
    "-",
    "-0",
    "007",
    "7.",
    ".5",
    "7.5",
    "7.505",
    "1e3",
    "٣",
    "2147483648",
    "9223372036854775808",
    "-9223372036854775808",
    "7 ",
    "10000000000000000",
    "2016-02-30",
    "2016-02-29",
    "2016-2-3",
    "0000-01-01",
    "2016-03-13T",
    "2016-10-16T00:30:00",
    "2016-01-01 24:00:00",
    "2016-01-01 23:59:60",
    "2016-01-01 10:00",
    "2016-01-01 10:00:00.5",
    "2016-01-01 10:00:00.1234567",
    "2016-01-01 10:00:00Z",
]
_FILE_NAMES = [
    "000000_0",
    "000000_0",
    "000001_0",
    "000000_0_copy_1",
    "0 a+b%20",
    "0sub/000000_0",
    "manual_0.tsv",
    "_tmp.000000_0",
    ".000000_0.swap",
]


def generate_edge_case_tables(seed: int = 1, scale: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, with about `60 * scale` customers."""
    customer_ids = [
        GUEST_CUSTOMER_ID,
        -7,
        0,
        *range(5_000_000_000, 5_000_000_000 + 60 * scale),
    ]
    rng = random.Random(seed)
    choice = rng.choice

    def sample_timestamp() -> datetime | None:
        return None if rng.random() < 0.05 else choice(_BOUNDARIES) + choice(_OFFSETS)

    def sample_customer_id() -> int | None:
        return (
            GUEST_CUSTOMER_ID
            if rng.random() < 1 / 3
            else choice([*customer_ids[:-4], *CLOSED_ACCOUNT_IDS, None])
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
        rng.shuffle(rows)
        return rows

    def make_account(customer_id: int) -> dict:
        return {
            "customer_id": customer_id,
            "churn_label": choice([1, 1, 1, 1, 2, 2, 2, 0, 3, None]),
            "gender": choice(["M", "F", "m", "F ", "", None]),
            "shipping_country": choice(_TEXTS),
            "date_created": sample_timestamp(),
            "year_of_birth": choice([1900, 1960, 1975, 1985, 1999, 2001, 2019, None]),
            "premier": choice([0, 1, 2, 3, 4, 5, 7, None]),
        }

    def make_receipt_line() -> dict:
        customer_id = sample_customer_id()
        return {
            "customer_id": customer_id,
            "product_id": choice([0, 11, 12, 13, None]),
            "division_id": choice([4, 5, 6, 7, 9, None]),
            "source_id": choice([0, 1, 2, 3, 4, None]),
            "item_qty": choice([1, 2, 0, -1, 2**31 - 1, None]),
            "signal_date": sample_timestamp(),
            "receipt_id": choice(
                [*range(120 if customer_id == GUEST_CUSTOMER_ID else 6), None]
            ),
            "price": choice(_PRICES),
        }

    def make_return_line(purchase: dict) -> dict:
        delay = choice(
            [timedelta(0), -_TICK, timedelta(3), timedelta(60), timedelta(60) + _TICK]
        )
        line = {
            **{
                name: purchase[name]
                for name in schemas.RETURNS.names
                if name in purchase
            },
            "source_id": choice([10, 10, 11, None]),
            "signal_date": (
                purchase["signal_date"] + delay
                if purchase["signal_date"]
                else sample_timestamp()
            ),
            "return_id": choice([0, 5, -5, 5_600_000_000, 2**62, None]),
            "return_action": choice(_TEXTS),
            "return_reason": choice(_TEXTS),
        }
        overrides = [
            {},
            {},
            {},
            {"customer_id": sample_customer_id()},
            {"receipt_id": 999},
            {"product_id": 99},
        ]
        return line | choice([*overrides, {"signal_date": None}])

    def make_session() -> dict:
        return {
            "customer_id": sample_customer_id(),
            "start_time": sample_timestamp(),
            "site": choice(["shop", "Shop", "", None]),
            "user_agent": choice(_TEXTS),
            **{
                name: choice([None, -1, 0, 0, 1, 3, 4, 15, 16])
                for name in schemas.SESSION_COUNTERS
            },
        }

    def make_score() -> dict:
        return {
            "customer_id": choice(
                [
                    GUEST_CUSTOMER_ID,
                    choice(customer_ids),
                    choice(customer_ids + CLOSED_ACCOUNT_IDS),
                ]
            ),
            "run_name": choice(
                ["boosted_plain", "Boosted_plain", "", "～", "\U0001f61e"]
            ),
            "scored_at": sample_timestamp(),
            "prediction": choice([0, 0, 0, 1, 1, 2, None]),
            "probability": choice([*_PROBABILITIES, rng.random()]),
        }

    accounts = [make_account(customer_id) for customer_id in customer_ids]
    receipts = add_duplicates([make_receipt_line() for _ in range(700 * scale)])
    returns = add_duplicates(
        [make_return_line(choice(receipts)) for _ in range(250 * scale)]
    )
    sessions = add_duplicates([make_session() for _ in range(700 * scale)])
    sessions += [
        sessions[0] | {"start_time": datetime(2016, 5, 5) + n * _TICK} for n in range(3)
    ]
    retained_customer_id = next(
        row["customer_id"] for row in accounts if row["churn_label"] == 1
    )
    single_class_run = {
        "customer_id": retained_customer_id,
        "run_name": "solo",
        "prediction": 0,
        "probability": 0.2,
    }
    redelivered_ids = [*customer_ids[: 50 * scale], *CLOSED_ACCOUNT_IDS, None]
    rows_by_folder = {
        "customer": [
            *(make_account(choice(redelivered_ids)) for _ in range(250 * scale)),
            *accounts[40:55],
        ],
        "receipts": receipts,
        "returns": returns,
        "websessions": sessions,
    }
    return {
        "customer_accounts": accounts,
        "receipt_lines": receipts,
        "return_lines": returns,
        "web_sessions": sessions,
        "past_scores": [
            *add_duplicates([make_score() for _ in range(600 * scale)]),
            single_class_run,
        ],
        "export_lines": _generate_export_lines(rows_by_folder, rng),
    }


def generate_learnable_tables() -> dict[str, list[dict]]:
    """Generate a larger edge-case dataset where most customers churn, mainly low-activity ones."""
    tables = generate_edge_case_tables(scale=40)
    rng = random.Random(0)
    session_counts = Counter(
        session["customer_id"] for session in tables["web_sessions"]
    )
    for account in tables["customer_accounts"]:
        if account["churn_label"] in (1, 2):
            churn_probability = (
                0.95 if session_counts[account["customer_id"]] < 11 else 0.15
            )
            account["churn_label"] = 2 if rng.random() < churn_probability else 1
    return tables


def _generate_export_lines(
    rows_by_folder: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    table_schemas = (
        schemas.ACCOUNTS,
        schemas.RECEIPTS,
        schemas.RETURNS,
        schemas.SESSIONS,
    )
    lines = []
    for (folder, rows), schema in zip(rows_by_folder.items(), table_schemas):
        for row in rows:
            fields = [
                r"\N" if row.get(name) is None else str(row[name])
                for name in schema.names
            ]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
            if rng.random() < 0.05:
                fields = rng.choice([fields[:-1], [*fields, ""], []])
            lines.append(
                {
                    "line_id": 3 * len(lines),
                    "folder": folder,
                    "file_name": rng.choice(_FILE_NAMES),
                    "line_text": "\t".join(fields),
                }
            )
    return lines
