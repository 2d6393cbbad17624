"""Synthetic loan test data with malformed values, duplicates and skewed keys."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone

from lendloom.layouts import FEED_SCHEMAS, MEASURE_COLS

CUSTOMER_IDS = ["A", "a", "A ", "", "B", "C", "D", "É", "Ａ", "\U0001f600", None]
VALID_DATES = [
    "2023-01-01",
    "2023-02-01",
    "2023-02-15",
    "2023-11-01",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-04-01",
    "2024-06-30",
    "2024-07-01",
    "2024-08-01",
    "2024-09-01",
    "2024-09-30",
    "2024-10-01",
    "2024-12-30",
]
INVALID_DATES = [
    None,
    "",
    "2023-02-30",
    "2024-9-1",
    "2024-09-1",
    " 2024-09-01",
    "2024-09-01 00:00:00",
]

INTEGER_STRINGS = [
    "3",
    " 4 ",
    "+5",
    "-2.9",
    ".5",
    "7.",
    "3_",
    "__3__",
    "_",
    "",
    "1e3",
    "3000000000",
    None,
]
NUMERIC_STRINGS = [
    "0",
    "-0.0",
    "1200.5",
    " 1200.50",
    "1.2e4",
    "-800",
    "900_",
    "1,200",
    "NaN",
    "inf",
    "-Infinity",
    "1d",
    "",
    None,
    "52000",
    "47000.25",
    "61000",
    "9e12",
]
DOUBLES = [None, math.nan, math.inf, 0.0, -0.0, -12.5, 20.25, 31.0, 44.5, 80.0, 5e9]
INTEGERS = [None, -1, 0, 2, 3, 4, 5, 9, 1500]
AMOUNTS = [None, 0.0, 0.0, 0.0, 0.0, -100.0, 100.0, 250.25, 4000.5]
CREDIT_HISTORY_STRINGS = [
    None,
    "2 Years and 6 Months",
    "6Months 2Years",
    "7 Years",
    "1 Year and 2 Months",
    "10 Years and 0 Months",
    "20 Years and 3 Months",
    "33 Years and 11 Months",
    "none",
]
LOAN_TYPES = [
    None,
    "",
    "Not Specified",
    "not specified",
    "Boat Loan",
    "boat LOAN",
    "Solar-Panel  loan ",
    "Boat Loan, Not Specified, and boat loan",
    "A AND B",
    "A and B",
    ", ,",
    "prêt ÉTUDIANT",
]
OCCUPATIONS = [
    None,
    "",
    "_",
    "____",
    "a_b",
    "Cook",
    "Cook",
    "cook",
    "unknown",
    'Vet, "on call" \\',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice

    def make_key() -> dict:
        return {
            "customer_id": choice(CUSTOMER_IDS),
            "snapshot_date": choice(VALID_DATES * 3 + INVALID_DATES),
        }

    def make_attributes() -> dict:
        return {
            "age": choice([*INTEGER_STRINGS, "31", "45", "4000"]),
            "occupation": choice(OCCUPATIONS),
        }

    def make_financials() -> dict:
        values_by_type = {"double": DOUBLES, "int": INTEGERS, "string": NUMERIC_STRINGS}
        row = {
            name: choice(values_by_type[dtype])
            for name, dtype in list(FEED_SCHEMAS["financials"].items())[2:]
        }
        for name in ["num_of_loan", "num_of_delayed_payment", "changed_credit_limit"]:
            row[name] = choice(INTEGER_STRINGS)
        return row | {
            "type_of_loan": choice(LOAN_TYPES),
            "credit_mix": choice(
                [None, "", "_", "__", "unknown", "Fair", "Fair", "fair", "Weak"]
            ),
            "credit_history_age": choice(CREDIT_HISTORY_STRINGS),
            "payment_of_min_amount": choice([None, "Yes", "No", "no", "?", ""]),
            "payment_behaviour": choice(
                [None, "saver", "saver", "__unknown", f"c{choice(range(40))}"]
            ),
        }

    def make_clickstream() -> dict:
        values = choice(
            [
                [None] * 20,
                [0] * 20,
                [5, -5] + [0] * 18,
                [2**31 - 1] * 2 + [1] * 18,
                *(
                    [choice([None, *range(-9, 60)]) for _ in MEASURE_COLS]
                    for _ in range(12)
                ),
            ]
        )
        return dict(zip(MEASURE_COLS, values))

    def make_loan(key: dict) -> dict:
        day = (
            key["snapshot_date"]
            if key["snapshot_date"] in VALID_DATES
            else "2024-12-14"
        )
        delay = timedelta(hours=choice([-30, 0, 5, 23, 24, 71, 72, 500, 2200, 9000]))
        posting_time = datetime.fromisoformat(day).replace(tzinfo=timezone.utc) + delay
        amounts = {
            name: choice(AMOUNTS) for name in ["loan_amt", "overdue_amt", "balance"]
        }
        if rng.random() < 0.03:
            amounts[choice(list(amounts))] = math.nan
        loan_id = choice([None, *range(25)])
        posted_at = choice([None, posting_time, posting_time])
        return key | amounts | {"loan_id": loan_id, "posted_at": posted_at}

    def make_table(
        make_values, size: int, hot_key_counts: dict[tuple, int]
    ) -> list[dict]:
        rows = [make_key() | make_values() for _ in range(size)]
        for (customer_id, day), n_versions in hot_key_counts.items():
            key = {"customer_id": customer_id, "snapshot_date": day}
            rows += [key | make_values() for _ in range(n_versions)]
        rows += rng.sample(rows, size // 10)
        rows += [
            {"customer_id": "COPIES", "snapshot_date": "2024-08-01"} | make_values()
        ] * 45
        rng.shuffle(rows)
        return rows

    wide_key = ("WIDE", "2024-09-01")
    deep_key = ("DEEP", "2024-04-01")
    orphan_key = ("LOST", "2024-09-01")
    null_customer_key = (None, "2024-07-01")
    tables = {
        "customer_attributes": make_table(
            make_attributes, 150, {wide_key: 70, deep_key: 1, null_customer_key: 60}
        ),
        "customer_financials": make_table(
            make_financials, 130, {wide_key: 2, deep_key: 24, orphan_key: 30}
        ),
        "clickstream": make_table(
            make_clickstream, 120, {deep_key: 30, (None, None): 40}
        ),
    }
    hot_customer_keys = [
        {"customer_id": "WIDE", "snapshot_date": choice(VALID_DATES)}
        for _ in range(150)
    ]
    loans = [
        make_loan(key)
        for key in [*(make_key() for _ in range(260)), *hot_customer_keys]
    ]
    tables["loan_daily"] = loans + [
        row | {"posted_at": None} for row in rng.sample(loans, 40)
    ]

    issue_times = [
        datetime(2024, 12, day, tzinfo=timezone.utc) for day in (1, 14, 15, 20)
    ]
    corrections = []
    for index, key in enumerate(
        [*(make_key() for _ in range(90)), *hot_customer_keys[:40]]
    ):
        is_removal = rng.random() < 0.2
        metadata = {"correction_id": index * 37 % 131, "issued_at": choice(issue_times)}
        values = {} if is_removal else make_financials()
        corrections.append(metadata | {"is_removal": is_removal} | key | values)
    tables["financial_corrections"] = corrections + rng.sample(corrections, 25)

    tables["default_labels"] = [
        {
            "customer_id": customer_id,
            "snapshot_date": day,
            "defaulted": choice([0, 0, 1, None]),
        }
        for customer_id in [*CUSTOMER_IDS[:-1], "WIDE", "DEEP"]
        for day in map(date.fromisoformat, VALID_DATES)
    ]
    tables["feed_lines"] = _generate_feed_lines(tables, rng)
    return tables


def _generate_feed_lines(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    def format_csv_field(value: object) -> str:
        if value is None:
            return rng.choice(["", '""'])
        text = {"nan": "NaN", "inf": "Inf"}.get(str(value), str(value))
        if "," in text or '"' in text or rng.random() < 0.1:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    sources = [
        "customer_attributes",
        "customer_financials",
        "clickstream",
        "loan_daily",
    ]
    files = [("unknown_feed", ["x,y", "1,2"])]
    for (feed, schema), source in zip(FEED_SCHEMAS.items(), sources):
        header = ",".join(schema)
        lines = ["", "   ", header] if feed == "attributes" else ["", "   "]
        for row in tables[source]:
            fields = [format_csv_field(row.get(name)) for name in schema]
            fields = rng.choice(
                [fields] * 20 + [fields[:1], fields[:3], [*fields, "more"]]
            )
            lines.append(",".join(fields))
        files += [(feed, [header, *lines[start::3]]) for start in range(3)]
    received_at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "feed": feed,
            "received_at": received_at,
            "line_text": text,
        }
        for file_id, (feed, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
