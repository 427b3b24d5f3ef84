"""DuckDB SQL equivalents of the queries in `evaluation`."""

_LABELLED = """
SELECT *, if(churn_label = 2, 1, 0) AS label
FROM past_scores JOIN customer_accounts USING (customer_id) WHERE churn_label IS NOT NULL
"""
_PREDICTIONS = f"({_LABELLED} AND prediction IN (0, 1))"
_PROBABILITIES = f"({_LABELLED} AND probability BETWEEN 0 AND 1)"

PREDICTION_COUNTS = f"""
SELECT run_name, prediction, label, count(*) AS n FROM {_PREDICTIONS} GROUP BY ALL
"""

CONFUSION_MATRIX = " UNION ALL ".join(f"""
SELECT run_name, {label} AS label, {prediction} AS prediction,
       count(*) FILTER (p.label = {label} AND p.prediction = {prediction}) AS n
FROM {_PREDICTIONS} p GROUP BY run_name
""" for label in (0, 1) for prediction in (0, 1))

CLASSIFICATION_METRICS = f"""
SELECT run_name, count(*) AS n, avg(hit) AS accuracy, 1 - avg(hit) AS test_error,
       coalesce(avg(hit) FILTER (prediction = 1), 0) AS precision_1,
       coalesce(avg(hit) FILTER (label = 1), 0) AS recall_1,
       coalesce(avg(hit) FILTER (prediction = 0), 0) AS precision_0,
       coalesce(avg(hit) FILTER (label = 0), 0) AS recall_0,
       2 * sum(hit) / (2 * sum(hit) + 2 * sum(1 - hit)) AS micro_f1
FROM (SELECT *, (prediction = label)::INT AS hit FROM {_PREDICTIONS}) GROUP BY run_name
"""

ACCURACY_AND_ERROR = (
    f"SELECT run_name, accuracy, test_error FROM ({CLASSIFICATION_METRICS})"
)
F1_SCORE = f"SELECT run_name, micro_f1 FROM ({CLASSIFICATION_METRICS})"

PRECISION_BY_CLASS = f"""
SELECT run_name, unnest([0, 1]) AS label, unnest([precision_0, precision_1]) AS "precision"
FROM ({CLASSIFICATION_METRICS})
"""

RECALL_BY_CLASS = f"""
SELECT run_name, unnest([0, 1]) AS label, unnest([recall_0, recall_1]) AS recall
FROM ({CLASSIFICATION_METRICS})
"""

SEGMENT_METRICS = f"""
SELECT s.*, m.accuracy AS run_accuracy FROM (
    SELECT run_name, dimension, segment, count(*) AS n, sum(label)::BIGINT AS leavers,
           sum(prediction)::BIGINT AS flagged, avg((label = prediction)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS precision_1,
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall_1
    FROM (SELECT *, unnest(['gender', 'shipping_country', 'premier']) AS dimension,
                 unnest([gender, shipping_country, premier::VARCHAR]) AS segment
          FROM {_PREDICTIONS})
    GROUP BY ALL
) s JOIN ({CLASSIFICATION_METRICS}) m USING (run_name)
"""

RUN_AGREEMENT = f"""
WITH verdicts AS (
    SELECT customer_id, run_name, label, max(prediction) AS guess FROM {_PREDICTIONS} GROUP BY ALL
)
SELECT *, (only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM (
    SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS customers,
           count(*) FILTER (a.guess = a.label AND b.guess = a.label) AS both_right,
           count(*) FILTER (a.guess = a.label AND b.guess <> a.label) AS only_a_right,
           count(*) FILTER (a.guess <> a.label AND b.guess = a.label) AS only_b_right,
           count(*) FILTER (a.guess <> a.label AND b.guess <> a.label) AS both_wrong,
           avg((a.guess = b.guess)::INT) AS agreement
    FROM verdicts a JOIN verdicts b ON a.customer_id = b.customer_id AND a.run_name < b.run_name
    GROUP BY ALL
)
"""

RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT run_name, label,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(label) OVER falling AS precision_here,
           sum(label) OVER falling / sum(label) OVER run
               - sum(1 - label) OVER falling / sum(1 - label) OVER run AS separation
    FROM {_PROBABILITIES}
    WINDOW run AS (PARTITION BY run_name),
           rising AS (PARTITION BY run_name ORDER BY probability),
           falling AS (PARTITION BY run_name ORDER BY probability DESC)
), runs AS (
    SELECT run_name, sum(label)::BIGINT AS p, sum(1 - label)::BIGINT AS n,
           sum(label * mid_rank) AS rank_sum, avg(precision_here) FILTER (label = 1) AS ap,
           max(abs(separation)) AS widest
    FROM ranked GROUP BY run_name
)
SELECT run_name, p AS positives, n AS negatives,
       if(p * n > 0, (rank_sum - p * (p + 1) / 2) / (p * n), NULL) AS roc_auc,
       if(p * n > 0, ap, NULL) AS average_precision, if(p * n > 0, widest, NULL) AS ks
FROM runs
"""

THRESHOLD_SWEEP = f"""
WITH counts AS (
    SELECT run_name, threshold_pct,
           count(*) FILTER (probability > threshold_pct / 100 AND label = 1) AS tp,
           count(*) FILTER (probability > threshold_pct / 100 AND label = 0) AS fp,
           count(*) FILTER (probability <= threshold_pct / 100 AND label = 1) AS fn,
           count(*) FILTER (probability <= threshold_pct / 100 AND label = 0) AS tn
    FROM (SELECT *, unnest(range(100))::INT AS threshold_pct FROM {_PROBABILITIES}) GROUP BY ALL
), ratios AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_1,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM counts
)
SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM ratios
"""

LIFT_DECILES = f"""
WITH placed AS (
    SELECT *, nullif(sum(label) OVER run, 0) AS run_leavers, count(*) OVER run AS run_rows,
           row_number() OVER (run ORDER BY probability DESC, customer_id) - 1 AS place
    FROM {_PROBABILITIES} WINDOW run AS (PARTITION BY run_name)
)
SELECT run_name, decile, count(*) AS n, sum(label)::BIGINT AS leavers,
       min(probability) AS min_probability, max(probability) AS max_probability,
       avg(label) / (run_leavers / run_rows) AS lift,
       sum(sum(label)) OVER (PARTITION BY run_name ORDER BY decile) / run_leavers
           AS cumulative_capture
FROM (SELECT *, (10 * place // run_rows + 1)::INT AS decile FROM placed)
GROUP BY run_name, decile, run_leavers, run_rows
"""

SCORE_CALIBRATION = f"""
SELECT *, sum(n * abs(mean_probability - observed_rate)) OVER run / sum(n) OVER run
          AS run_calibration_error
FROM (
    SELECT run_name, bin, count(*) AS n, avg(probability) AS mean_probability,
           avg(label) AS observed_rate, avg((probability - label) ^ 2) AS brier
    FROM (SELECT *, len([edge FOR edge IN range(1, 10) IF probability >= edge / 10])::INT AS bin
          FROM {_PROBABILITIES})
    GROUP BY ALL
)
WINDOW run AS (PARTITION BY run_name)
"""
