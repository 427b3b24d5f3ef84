"""DuckDB SQL equivalents of the queries in `features`."""

from lapsewatch.schemas import SESSION_COUNTERS


def _profiles_sql(as_of: str) -> str:
    tier_indicators = ", ".join(
        f"if(premier = {n}, 1, 0) AS premier_{n}" for n in range(1, 7)
    )
    return f"""
SELECT customer_id, churn_label, {tier_indicators},
       (year(DATE '{as_of}') - year_of_birth)::INT AS age,
       if(gender = 'M', 1, 0) AS male,
       if(gender = 'F', 1, 0) AS female,
       floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(date_created)) / 86400e6)::INT AS tenure_days
FROM customer_accounts
"""


ENCODED_ACCOUNTS = _profiles_sql("2017-01-01")

PROFILE_FEATURES = f"""
SELECT customer_id, if(churn_label = 2, 1, 0) AS label, * EXCLUDE (customer_id, churn_label)
FROM ({ENCODED_ACCOUNTS})
"""

_CODE_COUNTS = ", ".join(
    f"count(*) FILTER ({column} = {code}) AS {column}_{code}"
    for column, codes in (("division_id", (4, 5, 6, 7)), ("source_id", (1, 2, 3, 4)))
    for code in codes
)

ORDER_FEATURES = f"""
WITH of_lines AS (
    SELECT customer_id, sum(price)::DOUBLE AS sum_orders, sum(item_qty)::BIGINT AS sum_item_qty,
           {_CODE_COUNTS}
    FROM receipt_lines GROUP BY customer_id
), of_receipts AS (
    SELECT customer_id,
           min(amount)::DOUBLE AS min_order, sum(amount)::DOUBLE / count(amount) AS mean_order,
           max(amount)::DOUBLE AS max_order, count(amount) AS priced,
           min(items)::BIGINT AS min_item_qty, avg(items) AS mean_item_qty,
           max(items)::BIGINT AS max_item_qty
    FROM (SELECT customer_id, sum(price) AS amount, sum(item_qty) AS items
          FROM receipt_lines WHERE receipt_id IS NOT NULL GROUP BY customer_id, receipt_id)
    GROUP BY customer_id
)
SELECT customer_id, sum_orders, min_order, mean_order, max_order,
       if(division_id_4 IS NULL, NULL, coalesce(priced, 0)) AS count_orders,
       sum_item_qty, min_item_qty, mean_item_qty, max_item_qty, COLUMNS('(division|source)_id_')
FROM customer_accounts
LEFT JOIN of_lines USING (customer_id)
LEFT JOIN of_receipts USING (customer_id)
"""

RETURN_FEATURES = f"""
WITH of_returns AS (
    SELECT customer_id, count(*) FILTER (source_id = 10) AS from_10,
           sum(return_id)::DOUBLE AS id_sum, count(return_id) AS id_count
    FROM return_lines GROUP BY customer_id
), of_matches AS (
    SELECT b.customer_id, count(DISTINCT b.receipt_id) AS receipts
    FROM receipt_lines b JOIN return_lines r
      ON b.customer_id = r.customer_id AND b.receipt_id = r.receipt_id
     AND b.product_id IS NOT DISTINCT FROM r.product_id
    WHERE r.return_id IS NOT NULL GROUP BY b.customer_id
)
SELECT customer_id,
       coalesce(from_10, 0) AS source_id_10,
       coalesce(id_sum, 0) AS sum_returns,
       coalesce(sum_item_qty / nullif(id_sum, 0), 0) AS ratio_items_returns,
       coalesce(receipts, 0) AS receipts_with_returns,
       coalesce(sum_orders / receipts, if(sum_orders <> 0, 0, NULL)) AS ratio_orders_returns,
       coalesce(id_count, 0) AS corrected_sum_returns,
       coalesce(sum_item_qty / nullif(id_count, 0), 0) AS corrected_ratio_items_returns,
       coalesce(count_orders / receipts, if(count_orders <> 0, 0, NULL))
           AS corrected_ratio_orders_returns
FROM ({ORDER_FEATURES})
LEFT JOIN of_returns USING (customer_id)
LEFT JOIN of_matches USING (customer_id)
"""

_COUNTER_STATISTICS = ", ".join(
    f"min({c}) AS min_{c}, avg({c}) AS mean_{c}, max({c}) AS max_{c},"
    f" count(*) FILTER ({c} <> 0) / count(*) AS p_not0_{c}"
    for c in SESSION_COUNTERS
)

SESSION_FEATURES = f"""
SELECT customer_id, count(*) AS session_count, {_COUNTER_STATISTICS}
FROM customer_accounts JOIN web_sessions USING (customer_id) GROUP BY customer_id
"""


def _purchase_features_sql(as_of: str) -> str:
    return f"""
SELECT * EXCLUDE (corrected_sum_returns, corrected_ratio_items_returns,
                  corrected_ratio_orders_returns)
FROM ({_profiles_sql(as_of)})
JOIN ({ORDER_FEATURES}) USING (customer_id)
JOIN ({RETURN_FEATURES}) USING (customer_id)
"""


PURCHASE_FEATURE_TABLE = _purchase_features_sql("2017-01-01")

CUSTOMER_FEATURE_TABLE = f"""
SELECT * FROM ({PURCHASE_FEATURE_TABLE}) JOIN ({SESSION_FEATURES}) USING (customer_id)
"""

SESSION_FEATURE_TABLE = SESSION_FEATURES
EXPORTED_SESSION_FEATURES = SESSION_FEATURES
STORED_FEATURE_TABLES = CUSTOMER_FEATURE_TABLE


def features_before(cutoff: str, start: str = "-infinity") -> str:
    """Build the SQL for `CUSTOMER_FEATURE_TABLE` as of `cutoff`, using activity since `start`."""

    def build_time_filter(time_column: str) -> str:
        return f"{time_column} >= '{start}' AND {time_column} < '{cutoff}'"

    return f"""
WITH old_accounts AS (SELECT * FROM customer_accounts WHERE date_created < '{cutoff}'),
     old_receipts AS (SELECT * FROM receipt_lines WHERE {build_time_filter("signal_date")}),
     old_returns AS (SELECT * FROM return_lines WHERE {build_time_filter("signal_date")}),
     old_sessions AS (SELECT * FROM web_sessions WHERE {build_time_filter("start_time")})
SELECT * FROM (
    WITH customer_accounts AS (FROM old_accounts), receipt_lines AS (FROM old_receipts),
         return_lines AS (FROM old_returns), web_sessions AS (FROM old_sessions)
    SELECT * FROM ({_purchase_features_sql(cutoff)}) JOIN ({SESSION_FEATURES}) USING (customer_id)
)
"""


POINT_IN_TIME_FEATURES = features_before("2016-10-01")

REFRESH_PURCHASE_FEATURES = f"""
WITH touched AS (
    SELECT customer_id, max(CASE WHEN signal_date < '2016-11-01' THEN 0
                                 WHEN signal_date < '2016-12-01' THEN 1 ELSE 2 END) AS batch
    FROM (SELECT customer_id, signal_date FROM receipt_lines
          UNION ALL SELECT customer_id, signal_date FROM return_lines)
    GROUP BY customer_id
)
SELECT * EXCLUDE (batch), coalesce(batch, 0) AS last_batch
FROM ({PURCHASE_FEATURE_TABLE}) LEFT JOIN touched USING (customer_id)
"""

MONTHLY_FEATURE_SNAPSHOTS = """
WITH snapshots AS (
    SELECT day::DATE AS snapshot_date, customer_id
    FROM customer_accounts
    JOIN generate_series(TIMESTAMP '2016-02-01', TIMESTAMP '2017-01-01', INTERVAL 1 MONTH) t(day)
      ON date_created < day
), bought AS (
    SELECT snapshot_date, customer_id, sum(price)::DOUBLE AS sum_orders,
           sum(item_qty)::BIGINT AS sum_item_qty,
           count(DISTINCT receipt_id) FILTER (price IS NOT NULL) AS orders
    FROM snapshots JOIN receipt_lines USING (customer_id)
    WHERE signal_date < snapshot_date GROUP BY ALL
), returned AS (
    SELECT snapshot_date, customer_id, count(return_id) AS returns
    FROM snapshots JOIN return_lines USING (customer_id)
    WHERE signal_date < snapshot_date GROUP BY ALL
), visited AS (
    SELECT snapshot_date, customer_id, count(*) AS visits,
           avg(page_view_count) AS mean_page_view_count
    FROM snapshots JOIN web_sessions USING (customer_id)
    WHERE start_time < snapshot_date GROUP BY ALL
)
SELECT snapshot_date, customer_id, sum_orders, sum_item_qty, coalesce(orders, 0) AS count_orders,
       coalesce(returns, 0) AS return_count, coalesce(visits, 0) AS session_count,
       mean_page_view_count
FROM snapshots
LEFT JOIN bought USING (snapshot_date, customer_id)
LEFT JOIN returned USING (snapshot_date, customer_id)
LEFT JOIN visited USING (snapshot_date, customer_id)
"""

_FROM_CUSTOMER_RECEIPTS = "FROM receipt_lines WHERE customer_id = a.customer_id AND signal_date < '2017-01-01'"
_FROM_CUSTOMER_SESSIONS = (
    "FROM web_sessions WHERE customer_id = a.customer_id AND start_time < '2017-01-01'"
)
_RECENT_TOTALS = ", ".join(
    f"""
    (SELECT count(DISTINCT receipt_id) {_FROM_CUSTOMER_RECEIPTS} AND signal_date >= DATE '2017-01-01' - {n})
        AS orders_{n}d,
    (SELECT coalesce(sum(price), 0)::DOUBLE {_FROM_CUSTOMER_RECEIPTS} AND signal_date >= DATE '2017-01-01' - {n})
        AS spend_{n}d,
    (SELECT count(*) {_FROM_CUSTOMER_SESSIONS} AND start_time >= DATE '2017-01-01' - {n}) AS sessions_{n}d"""
    for n in (30, 90, 365)
)

RECENT_ACTIVITY_FEATURES = f"""
SELECT customer_id,
    (SELECT (epoch_us(TIMESTAMP '2017-01-01') - epoch_us(max(signal_date))) // 86400000000
     {_FROM_CUSTOMER_RECEIPTS})::INT AS days_since_order,
    (SELECT (epoch_us(TIMESTAMP '2017-01-01') - epoch_us(max(start_time))) // 86400000000
     {_FROM_CUSTOMER_SESSIONS})::INT AS days_since_session,
    {_RECENT_TOTALS}
FROM customer_accounts a
"""

PURCHASE_GAP_FEATURES = """
WITH timed_orders AS (
    SELECT customer_id, epoch_us(min(signal_date)) AS moment
    FROM receipt_lines JOIN customer_accounts USING (customer_id)
    WHERE receipt_id IS NOT NULL AND signal_date < '2017-01-01' GROUP BY customer_id, receipt_id
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS gap
    FROM timed_orders
)
SELECT customer_id, count(*) AS order_count,
       min(gap) / 86400e6 AS min_gap_days, median(gap) / 86400e6 AS median_gap_days,
       avg(gap) / 86400e6 AS mean_gap_days, max(gap) / 86400e6 AS max_gap_days,
       epoch_us(TIMESTAMP '2017-01-01') - max(moment) > max(gap) AS overdue
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""
