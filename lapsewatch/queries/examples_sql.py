"""DuckDB SQL equivalents of the queries in `examples`."""

from lapsewatch.queries import features_sql
from lapsewatch.queries.defaults import SPEC

_FEATURE_LIST = f"[{', '.join(f'{name}::DOUBLE' for name in SPEC.features)}]"
_NAMES = [*SPEC.features, "label"]


def _hash_fraction_sql(salt: str) -> str:
    return f"('0x' || md5('{salt}:42:' || customer_id)[1:8])::BIGINT / 4294967296"


COMPLETE_CASES = f"""
SELECT * FROM ({features_sql.CUSTOMER_FEATURE_TABLE}) WHERE COLUMNS(*) IS NOT NULL
"""

TRAINING_EXAMPLES = f"""
SELECT customer_id, if(churn_label = 2, 1, 0) AS label, {_FEATURE_LIST} AS features
FROM ({COMPLETE_CASES})
"""

TRAIN_TEST_SPLIT = f"""
SELECT customer_id, label, if({_hash_fraction_sql("split")} < 0.7, 'train', 'test') AS subset
FROM ({TRAINING_EXAMPLES})
"""

BALANCE_CLASSES = f"""
SELECT customer_id, label FROM ({TRAIN_TEST_SPLIT}) WHERE subset = 'train'
QUALIFY label = 1 OR sum(label) OVER () = 0
     OR {_hash_fraction_sql("sample")} < sum(label) OVER () / sum(1 - label) OVER ()
"""

CLASS_COUNTS = f"""
WITH split AS ({TRAIN_TEST_SPLIT})
SELECT stage, label, count(*) AS examples,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM (SELECT 'all' AS stage, label FROM split
      UNION ALL SELECT subset, label FROM split
      UNION ALL SELECT 'balanced', label FROM ({BALANCE_CLASSES}))
GROUP BY stage, label
"""

INDEX_LABELS = f"""
SELECT label, count(*) AS examples,
       (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index
FROM ({TRAINING_EXAMPLES}) GROUP BY label
"""

INDEX_FEATURES = f"""
WITH slots AS (
    SELECT slot, count(DISTINCT x) <= 2 AS is_categorical, min(x) AS low, max(x) AS high
    FROM (SELECT generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS x
          FROM ({TRAINING_EXAMPLES}))
    GROUP BY slot
)
SELECT slot::INT AS slot, {_NAMES}[slot + 1] AS feature, is_categorical,
       if(is_categorical, if(high = 0, high, low), NULL) AS value_0,
       if(is_categorical AND low < high, if(high = 0, low, high), NULL) AS value_1
FROM slots
"""

FEATURE_COVERAGE = f"""
SELECT outcome, count(*) AS accounts, count(churn_label) AS labelled,
       count(*) FILTER (churn_label = 2) AS leavers, avg((churn_label = 2)::INT) AS churn_rate
FROM (
    SELECT churn_label,
        CASE WHEN NOT EXISTS (FROM web_sessions WHERE customer_id = a.customer_id) THEN 'no_session'
             WHEN churn_label IS NULL THEN 'no_label'
             WHEN NOT EXISTS (FROM receipt_lines WHERE customer_id = a.customer_id)
                 THEN 'no_receipt'
             WHEN year_of_birth IS NULL OR date_created IS NULL THEN 'profile_gap'
             WHEN customer_id NOT IN (SELECT customer_id FROM ({COMPLETE_CASES})) THEN 'feature_gap'
             ELSE 'complete' END AS outcome
    FROM customer_accounts a
)
GROUP BY outcome
"""

FEATURE_SUMMARY = f"""
SELECT feature, label, count(x) AS value_count, count(*) - count(x) AS null_count,
       count(*) FILTER (x = 0) AS zero_count, min(x) AS min_value, avg(x) AS mean_value,
       max(x) AS max_value, stddev_samp(x) AS stddev_value
FROM (SELECT if(churn_label = 2, 1, 0) AS label, unnest({SPEC.features}) AS feature,
             unnest({_FEATURE_LIST}) AS x
      FROM ({features_sql.CUSTOMER_FEATURE_TABLE}) WHERE churn_label IS NOT NULL)
GROUP BY feature, label
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT customer_id, unnest(range({len(_NAMES)}))::INT AS slot,
           unnest(list_append(features, label)) AS x
    FROM ({TRAINING_EXAMPLES})
)
SELECT a.slot AS slot_a, b.slot AS slot_b,
       {_NAMES}[a.slot + 1] AS name_a, {_NAMES}[b.slot + 1] AS name_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.slot < b.slot
GROUP BY a.slot, b.slot
"""


def _feature_separation_sql(examples_sql: str) -> str:
    return f"""
SELECT slot, {_NAMES}[slot + 1] AS feature, p AS positives, n AS negatives,
       if(p * n > 0, (rank_sum - p * (p + 1) / 2) / (p * n), NULL) AS roc_auc,
       if(p * n > 0, widest, NULL) AS ks
FROM (
    SELECT slot, sum(label)::BIGINT AS p, sum(1 - label)::BIGINT AS n,
           sum(label * mid_rank) AS rank_sum, max(abs(gap)) AS widest
    FROM (
        SELECT slot, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               sum(label) OVER rising / sum(label) OVER whole
                   - sum(1 - label) OVER rising / sum(1 - label) OVER whole AS gap
        FROM (SELECT label, (generate_subscripts(features, 1) - 1)::INT AS slot,
                     unnest(features) AS x FROM ({examples_sql}))
        WHERE x IS NOT NULL
        WINDOW whole AS (PARTITION BY slot), rising AS (PARTITION BY slot ORDER BY x)
    )
    GROUP BY slot
)
"""


FEATURE_SEPARATION = _feature_separation_sql(TRAINING_EXAMPLES)

_BOTH_WINDOWS = " UNION ALL ".join(
    f"SELECT {label} AS label, {_FEATURE_LIST} AS features"
    f" FROM ({features_sql.features_before(cutoff, start)})"
    for label, start, cutoff in [
        (0, "2016-07-03", "2016-10-02"),
        (1, "2016-10-02", "2017-01-01"),
    ]
)

FEATURE_DRIFT = f"""
SELECT feature, negatives AS earlier_customers, positives AS later_customers,
       roc_auc AS chance_higher, ks
FROM ({_feature_separation_sql(_BOTH_WINDOWS)}) WHERE feature NOT IN ('age', 'tenure_days')
"""
