"""Declared schemas of the input tables. Column order is also the field order of the raw files."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS = _schema(
    customer_id=_ID,
    churn_label=_INT,
    gender=_TEXT,
    shipping_country=_TEXT,
    date_created=_TIME,
    year_of_birth=_INT,
    premier=_INT,
)

RECEIPTS = _schema(
    customer_id=_ID,
    product_id=_ID,
    division_id=_INT,
    source_id=_INT,
    item_qty=_INT,
    signal_date=_TIME,
    receipt_id=_ID,
    price=DecimalType(18, 2),
)

RETURNS = _schema(
    customer_id=_ID,
    product_id=_ID,
    division_id=_INT,
    source_id=_INT,
    item_qty=_INT,
    signal_date=_TIME,
    receipt_id=_ID,
    return_id=_ID,
    return_action=_TEXT,
    return_reason=_TEXT,
)

SESSIONS = _schema(
    customer_id=_ID,
    country=_TEXT,
    start_time=_TIME,
    site=_TEXT,
    page_view_count=_INT,
    non_page_view_events_count=_INT,
    user_agent=_TEXT,
    screen_resolution=_TEXT,
    browser_size=_TEXT,
    product_view_count=_INT,
    product_views_distinct_count=_INT,
    products_added_to_bag_count=_INT,
    products_saved_for_later_from_product_page_count=_INT,
    products_saved_for_later_from_category_page_count=_INT,
    products_purchased_distinct_count=_INT,
    products_purchased_total_count=_INT,
)

SCORES = _schema(
    customer_id=_ID,
    run_name=_TEXT,
    scored_at=_TIME,
    prediction=_INT,
    probability=DoubleType(),
)

EXPORT_LINES = _schema(line_id=_ID, folder=_TEXT, file_name=_TEXT, line_text=_TEXT)

TABLES = {
    "customer_accounts": ACCOUNTS,
    "receipt_lines": RECEIPTS,
    "return_lines": RETURNS,
    "web_sessions": SESSIONS,
    "past_scores": SCORES,
    "export_lines": EXPORT_LINES,
}

SESSION_COUNTERS = tuple(name for name in SESSIONS.names if name.endswith("_count"))
