"""DuckDB SQL equivalents of the queries in `feature_groups`."""

from lapsewatch.queries import features_sql

_PROFILES = f"FROM ({features_sql.PROFILE_FEATURES})"
_ORDERS = f"FROM ({features_sql.ORDER_FEATURES})"
_RETURNS = f"FROM ({features_sql.RETURN_FEATURES})"
_SESSIONS = f"FROM ({features_sql.SESSION_FEATURES})"

ENCODED_ACCOUNTS = features_sql.ENCODED_ACCOUNTS
BINARY_LABEL = f"SELECT customer_id, label {_PROFILES}"
PREMIER_ONE_HOT = f"SELECT customer_id, COLUMNS('^premier_') {_PROFILES}"
GENDER_FLAGS = f"SELECT customer_id, male, female {_PROFILES}"
CUSTOMER_AGE = f"SELECT customer_id, age {_PROFILES}"
TENURE_DAYS = f"SELECT customer_id, tenure_days {_PROFILES}"

TOTAL_SPEND = f"SELECT customer_id, sum_orders {_ORDERS}"
ORDER_VALUE_STATS = f"SELECT customer_id, min_order, mean_order, max_order {_ORDERS}"
ORDER_COUNT = f"SELECT customer_id, count_orders {_ORDERS}"
TOTAL_ITEMS = f"SELECT customer_id, sum_item_qty {_ORDERS}"
BASKET_SIZE_STATS = (
    f"SELECT customer_id, min_item_qty, mean_item_qty, max_item_qty {_ORDERS}"
)
DIVISION_COUNTS = f"SELECT customer_id, COLUMNS('^division_id_') {_ORDERS}"
SOURCE_COUNTS = f"SELECT customer_id, COLUMNS('^source_id_') {_ORDERS}"

RETURN_SOURCE_COUNT = f"SELECT customer_id, source_id_10 {_RETURNS}"
RETURN_TOTAL = f"SELECT customer_id, sum_returns, corrected_sum_returns {_RETURNS}"
RECEIPTS_WITH_RETURNS = f"SELECT customer_id, receipts_with_returns {_RETURNS}"
ITEMS_PER_RETURN = f"SELECT customer_id, COLUMNS('ratio_items_returns') {_RETURNS}"
SPEND_PER_RETURNED_RECEIPT = (
    f"SELECT customer_id, COLUMNS('ratio_orders_returns') {_RETURNS}"
)
ZERO_FILLED_RETURN_FEATURES = f"""
SELECT customer_id, source_id_10, sum_returns, ratio_items_returns, receipts_with_returns {_RETURNS}
"""

SESSION_COUNT = f"SELECT customer_id, session_count {_SESSIONS}"
SESSION_COUNTER_STATS = f"SELECT customer_id, COLUMNS('^(min|mean|max)_') {_SESSIONS}"
SESSION_NONZERO_SHARE = f"SELECT customer_id, COLUMNS('^p_not0_') {_SESSIONS}"
