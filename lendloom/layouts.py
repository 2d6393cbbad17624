"""Table names, column names and storage schemas. Each schema maps column names to Spark types."""

from __future__ import annotations

from collections.abc import Mapping

CUSTOMER_COL = "customer_id"
DATE_COL = "snapshot_date"
KEY_COLS = [CUSTOMER_COL, DATE_COL]
MONTH_COL = "snapshot_month"
MEASURE_COLS = [f"fe_{number}" for number in range(1, 21)]

_RAW_KEY_SCHEMA = {CUSTOMER_COL: "string", DATE_COL: "string"}

ATTRIBUTES_SCHEMA = {**_RAW_KEY_SCHEMA, "age": "string", "occupation": "string"}

FINANCIALS_SCHEMA = {
    **_RAW_KEY_SCHEMA,
    "annual_income": "string",
    "monthly_inhand_salary": "double",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "int",
    "num_of_loan": "string",
    "type_of_loan": "string",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "string",
    "changed_credit_limit": "string",
    "num_credit_inquiries": "double",
    "credit_mix": "string",
    "outstanding_debt": "string",
    "credit_utilization_ratio": "double",
    "credit_history_age": "string",
    "payment_of_min_amount": "string",
    "total_emi_per_month": "double",
    "amount_invested_monthly": "string",
    "payment_behaviour": "string",
    "monthly_balance": "string",
}

CLICKSTREAM_SCHEMA = {**_RAW_KEY_SCHEMA, **dict.fromkeys(MEASURE_COLS, "int")}

LOAN_FEED_SCHEMA = {
    **_RAW_KEY_SCHEMA,
    "loan_id": "bigint",
    "loan_amt": "double",
    "overdue_amt": "double",
    "balance": "double",
}

LOANS_SCHEMA = {**LOAN_FEED_SCHEMA, "posted_at": "timestamp"}

CORRECTIONS_SCHEMA = {
    "correction_id": "bigint",
    "issued_at": "timestamp",
    "is_removal": "boolean",
    **FINANCIALS_SCHEMA,
}

FEED_LINES_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "feed": "string",
    "received_at": "timestamp",
    "line_text": "string",
}

# Schema (in file column order) and target bronze table for each CSV feed.
FEED_SCHEMAS = {
    "attributes": ATTRIBUTES_SCHEMA,
    "financials": FINANCIALS_SCHEMA,
    "clickstream": CLICKSTREAM_SCHEMA,
    "loan_daily": LOAN_FEED_SCHEMA,
}
BRONZE_TABLES = {
    "attributes": "customer_attributes",
    "financials": "customer_financials",
    "clickstream": "clickstream",
    "loan_daily": "loan_daily",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
