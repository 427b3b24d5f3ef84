"""DuckDB SQL equivalents of the queries in `activity`."""

SORTED_ACCOUNTS = "SELECT * FROM customer_accounts ORDER BY customer_id"

ACCOUNTS_WITH_SPEND = """
SELECT *, (SELECT sum(price) FROM receipt_lines WHERE customer_id = a.customer_id)::DECIMAL(28, 2)
          AS spend
FROM customer_accounts a
"""

CUSTOMER_RECEIPTS = (
    "SELECT * FROM receipt_lines JOIN customer_accounts USING (customer_id)"
)
CUSTOMER_RETURNS = (
    "SELECT * FROM customer_accounts LEFT JOIN return_lines USING (customer_id)"
)
CUSTOMER_SESSIONS = (
    "SELECT * FROM web_sessions SEMI JOIN customer_accounts USING (customer_id)"
)

MATCH_RETURNS = """
SELECT b.customer_id, b.receipt_id, b.product_id, b.item_qty, b.price, b.signal_date AS bought_at,
       r.customer_id IS NOT NULL AS is_matched,
       r.return_id, r.item_qty AS returned_qty, r.signal_date AS returned_at
FROM receipt_lines b
LEFT JOIN return_lines r
  ON b.customer_id = r.customer_id AND b.receipt_id = r.receipt_id
 AND b.product_id IS NOT DISTINCT FROM r.product_id
WHERE b.customer_id IN (SELECT customer_id FROM customer_accounts)
"""

RETURNED_LINES = f"""
SELECT customer_id, receipt_id, return_id FROM ({MATCH_RETURNS}) WHERE return_id IS NOT NULL
"""

UNMATCHED_RETURNS = """
SELECT * FROM (
    SELECT customer_id, receipt_id, product_id, return_id, signal_date,
        CASE WHEN NOT EXISTS (FROM customer_accounts a WHERE a.customer_id = r.customer_id)
                 THEN 'unknown_customer'
             WHEN NOT EXISTS (FROM receipt_lines b WHERE b.receipt_id = r.receipt_id)
                 THEN 'unknown_receipt'
             WHEN NOT EXISTS (FROM receipt_lines b WHERE b.receipt_id = r.receipt_id
                              AND b.customer_id = r.customer_id)
                 THEN 'other_buyer'
             WHEN NOT EXISTS (FROM receipt_lines b WHERE b.receipt_id = r.receipt_id
                              AND b.customer_id = r.customer_id
                              AND b.product_id IS NOT DISTINCT FROM r.product_id)
                 THEN 'product_not_on_receipt' END AS reason
    FROM return_lines r
) WHERE reason IS NOT NULL
"""

BROWSING_BEFORE_PURCHASE = """
WITH timed_orders AS (
    SELECT customer_id, receipt_id, min(signal_date) AS ordered_at FROM receipt_lines
    WHERE customer_id IS NOT NULL AND receipt_id IS NOT NULL AND signal_date IS NOT NULL
    GROUP BY ALL
), week_before AS (
    SELECT o.customer_id, receipt_id, ordered_at, count(start_time) AS sessions_7d,
           coalesce(sum(product_view_count), 0)::BIGINT AS product_views_7d
    FROM timed_orders o LEFT JOIN web_sessions s ON o.customer_id = s.customer_id
     AND start_time BETWEEN ordered_at - INTERVAL 7 DAY AND ordered_at
    GROUP BY ALL
)
SELECT w.*, s.start_time AS last_session_at
FROM week_before w
ASOF LEFT JOIN (FROM web_sessions WHERE start_time IS NOT NULL) s
  ON w.customer_id = s.customer_id AND w.ordered_at >= s.start_time
"""
