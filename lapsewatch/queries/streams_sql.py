"""DuckDB SQL batch equivalents of the final results of `streams`, computed over the full tables."""

from lapsewatch.queries import features_sql, ingestion_sql

STREAM_EXPORT_FILES = ingestion_sql.DELIVERY_LEDGER

STREAM_SESSION_FEATURES = features_sql.SESSION_FEATURES

STREAM_PURCHASE_FEATURES = features_sql.PURCHASE_FEATURE_TABLE

STREAM_ORDER_FEATURES = f"""
SELECT * FROM ({features_sql.ORDER_FEATURES}) SEMI JOIN receipt_lines USING (customer_id)
"""

STREAM_RETURN_MATCHES = """
SELECT b.customer_id, b.receipt_id, b.product_id, r.return_id, b.signal_date AS bought_at,
       r.signal_date AS returned_at, b.price, r.item_qty AS returned_qty
FROM receipt_lines b JOIN return_lines r
  ON b.customer_id = r.customer_id AND b.receipt_id = r.receipt_id
 AND b.product_id IS NOT DISTINCT FROM r.product_id
WHERE r.return_id IS NOT NULL
  AND r.signal_date BETWEEN b.signal_date AND b.signal_date + INTERVAL 60 DAY
"""

STREAM_DAILY_ACTIVITY = """
SELECT start_time::DATE AS activity_date, site, count(*) AS sessions,
       coalesce(sum(page_view_count), 0)::BIGINT AS page_views,
       coalesce(sum(products_purchased_total_count), 0)::BIGINT AS units_purchased,
       count(*) FILTER (products_purchased_total_count > 0) AS buying_sessions
FROM (SELECT DISTINCT * FROM web_sessions WHERE start_time IS NOT NULL) GROUP BY ALL
"""

STREAM_ACTIVITY_SPELLS = """
WITH visits AS (
    SELECT customer_id, start_time,
           start_time > INTERVAL 30 DAY
               + lag(start_time) OVER (PARTITION BY customer_id ORDER BY start_time) AS resumes
    FROM web_sessions WHERE customer_id IS NOT NULL AND start_time IS NOT NULL
), spells AS (
    SELECT customer_id, min(start_time) AS spell_start, max(start_time) AS spell_end,
           count(*) AS sessions, spell < max(spell) OVER (PARTITION BY customer_id) AS came_back
    FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY customer_id ORDER BY start_time)
                    AS spell FROM visits)
    GROUP BY customer_id, spell
)
SELECT *, NOT came_back AND spell_end + INTERVAL 30 DAY < TIMESTAMP '2017-01-01' AS lapsed
FROM spells
"""

STREAM_MODEL_MONITOR = """
SELECT run_name, scored_at::DATE AS score_date, count(*) AS score_rows,
       count(*) - count(guess) AS failed, count(*) FILTER (guess) AS flagged,
       count(guess = leaves) AS evaluated, count(*) FILTER (guess = leaves) AS correct,
       avg((guess = leaves)::INT) AS accuracy
FROM (SELECT *, CASE prediction WHEN 1 THEN true WHEN 0 THEN false END AS guess,
             churn_label = 2 AS leaves
      FROM past_scores LEFT JOIN customer_accounts USING (customer_id))
GROUP BY ALL
"""
