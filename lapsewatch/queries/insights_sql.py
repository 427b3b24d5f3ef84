"""DuckDB SQL equivalents of the queries in `insights`."""

from lapsewatch.schemas import SESSION_COUNTERS

RETENTION_SHORTLIST = """
WITH risks AS (
    SELECT customer_id, max(probability) AS probability FROM past_scores
    WHERE run_name = 'boosted_plain' AND probability BETWEEN 0 AND 1 GROUP BY customer_id
), spending AS (
    SELECT customer_id, sum(price)::DOUBLE AS spend FROM receipt_lines
    WHERE year(signal_date) = 2016 GROUP BY customer_id
)
SELECT customer_id, shipping_country,
       row_number() OVER (PARTITION BY shipping_country
                          ORDER BY probability * spend DESC, customer_id)::INT AS list_rank,
       probability, spend, probability * spend AS spend_at_risk
FROM customer_accounts JOIN risks USING (customer_id) JOIN spending USING (customer_id)
WHERE spend > 0 QUALIFY list_rank <= 100
"""

CHURN_RATE_BY_SEGMENT = """
SELECT grouping(gender, shipping_country, premier)::INT AS rolled_up,
       gender, shipping_country, premier, count(*) AS customers,
       count(*) FILTER (churn_label = 2) AS leavers, avg((churn_label = 2)::INT) AS churn_rate,
       coalesce(sum(paid), 0)::DOUBLE AS spend,
       coalesce(sum(paid) FILTER (churn_label = 2), 0)::DOUBLE AS leaver_spend
FROM customer_accounts
LEFT JOIN (SELECT customer_id, sum(price) AS paid FROM receipt_lines GROUP BY customer_id)
    USING (customer_id)
WHERE churn_label IS NOT NULL
GROUP BY CUBE (gender, shipping_country, premier) HAVING count(*) > 0
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT customer_id, date_trunc('month', date_created)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', date_created)) AS cohort_size
    FROM customer_accounts
)
SELECT cohort_month, date_diff('month', cohort_month, signal_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(price), 0)::DOUBLE AS spend
FROM members JOIN receipt_lines USING (customer_id)
WHERE signal_date >= cohort_month GROUP BY cohort_month, months_since, cohort_size
"""

_RETURN_MATCH_CONDITION = """
b.customer_id = r.customer_id AND b.receipt_id = r.receipt_id AND b.product_id = r.product_id
AND r.return_id IS NOT NULL
"""

PRODUCT_RETURN_RATES = f"""
WITH sold AS (
    SELECT product_id, price, EXISTS (FROM return_lines r WHERE {_RETURN_MATCH_CONDITION}) AS came_back
    FROM receipt_lines b WHERE product_id IS NOT NULL
), reasons AS (
    SELECT product_id, return_reason AS top_reason FROM return_lines r
    WHERE return_reason <> '' AND EXISTS (FROM receipt_lines b WHERE {_RETURN_MATCH_CONDITION})
    GROUP BY product_id, return_reason
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, return_reason) = 1
)
SELECT product_id, count(*) AS lines_sold, count(*) FILTER (came_back) AS lines_returned,
       avg(came_back::INT) AS return_rate,
       coalesce(sum(price) FILTER (came_back), 0)::DOUBLE AS returned_value, top_reason
FROM sold LEFT JOIN reasons USING (product_id) GROUP BY product_id, top_reason
"""

BROWSING_FUNNEL = """
SELECT date_trunc('month', start_time)::DATE AS month_start, site,
       if(churn_label = 2, 1, 0) AS label,
       count(*) AS sessions, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (product_view_count > 0) AS viewed,
       count(*) FILTER (greatest(products_saved_for_later_from_product_page_count,
                                 products_saved_for_later_from_category_page_count) > 0) AS saved,
       count(*) FILTER (products_added_to_bag_count > 0) AS bagged,
       count(*) FILTER (products_purchased_total_count > 0) AS purchased,
       count(*) FILTER (products_added_to_bag_count > 0
                        AND (products_purchased_total_count > 0) IS NOT TRUE) AS abandoned,
       count(*) FILTER (products_purchased_total_count > 0) / count(*) AS conversion
FROM web_sessions JOIN customer_accounts USING (customer_id)
WHERE start_time IS NOT NULL AND churn_label IS NOT NULL GROUP BY ALL
"""

APPROX_HEAVY_VISITORS = """
SELECT customer_id, count(*) AS estimated_sessions, sum(count(*)) OVER ()::BIGINT AS total_sessions
FROM web_sessions WHERE customer_id IS NOT NULL GROUP BY customer_id
QUALIFY estimated_sessions * 500 >= total_sessions
"""

_ACTIVITY_TABLES = (
    ("receipt_lines", "signal_date", ("item_qty", "price")),
    ("return_lines", "signal_date", ("item_qty",)),
    ("web_sessions", "start_time", SESSION_COUNTERS),
)

INPUT_QUALITY_REPORT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) - count(t.customer_id) AS null_customer_rows,
       count(t.customer_id) - count(a.customer_id) AS unknown_customer_rows,
       count(*) - count({time_column}) AS null_time_rows,
       count(*) FILTER ({time_column} < date_created) AS before_account_rows,
       count(*) FILTER (least({", ".join(measure_columns)}) < 0) AS negative_rows,
       min({time_column}) AS first_time, max({time_column}) AS last_time
FROM {table} t LEFT JOIN customer_accounts a ON t.customer_id = a.customer_id
""" for table, time_column, measure_columns in _ACTIVITY_TABLES)

_CODED_COLUMNS = (
    ("customer_accounts", "churn_label", "1, 2"),
    ("customer_accounts", "gender", "'M', 'F'"),
    ("customer_accounts", "premier", "1, 2, 3, 4, 5, 6"),
    ("receipt_lines", "division_id", "4, 5, 6, 7"),
    ("receipt_lines", "source_id", "1, 2, 3, 4"),
    ("return_lines", "source_id", "10"),
)

CODE_DOMAIN_AUDIT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS code,
       coalesce({column} IN ({codes}), false) AS is_listed, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, count(*) / (SELECT count(*) FROM {table}) AS share
FROM {table} GROUP BY {column}
""" for table, column, codes in _CODED_COLUMNS)

SESSION_COUNTER_DRIFT = f"""
WITH bucketed AS (
    SELECT start_time, counter_name,
           CASE WHEN x IS NULL THEN 0 WHEN x < 0 THEN 1 WHEN x = 0 THEN 2
                ELSE least(7, 2 + length(bin(x))) END AS own_bucket
    FROM (SELECT start_time, unnest({list(SESSION_COUNTERS)}) AS counter_name,
                 unnest([{", ".join(SESSION_COUNTERS)}]) AS x
          FROM web_sessions WHERE year(start_time) IN (2015, 2016))
), shares AS (
    SELECT date_trunc(if(year(start_time) = 2015, 'year', 'month'), start_time)::DATE AS period,
           counter_name, bucket, count(*) AS sessions,
           (count(*) FILTER (own_bucket = bucket) + 1) / (count(*) + 8) AS share
    FROM (SELECT *, unnest(range(8)) AS bucket FROM bucketed) GROUP BY ALL
)
SELECT m.period AS month_start, counter_name, m.sessions, b.sessions AS baseline_sessions,
       sum((m.share - b.share) * ln(m.share / b.share)) AS psi
FROM shares m JOIN shares b USING (counter_name, bucket)
WHERE year(m.period) = 2016 AND year(b.period) = 2015 GROUP BY ALL
"""

REPURCHASE_SURVIVAL = """
WITH timed_orders AS (
    SELECT customer_id, premier, epoch_us(min(signal_date)) AS moment
    FROM receipt_lines JOIN customer_accounts USING (customer_id)
    WHERE receipt_id IS NOT NULL AND signal_date < '2017-01-01'
    GROUP BY customer_id, premier, receipt_id
), waits AS (
    SELECT *, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS ended
    FROM timed_orders
), steps AS (
    SELECT premier,
           ((coalesce(ended, epoch_us(TIMESTAMP '2017-01-01')) - moment) // 86400000000)::INT
               AS wait_days,
           count(ended) AS reordered, count(*) - count(ended) AS still_open
    FROM waits GROUP BY ALL
), risks AS (
    SELECT premier, wait_days,
           sum(reordered + still_open) OVER (PARTITION BY premier ORDER BY wait_days DESC)::BIGINT
               AS at_risk,
           reordered, still_open
    FROM steps
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY premier ORDER BY wait_days)
           AS survival
FROM risks
"""
