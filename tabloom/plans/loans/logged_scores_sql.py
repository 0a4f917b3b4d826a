"""DuckDB SQL reference queries for the `logged_scores` jobs."""

from tabloom.plans.fragments_sql import share

_LABELLED = """
    SELECT model_name, logit, risk_flag FROM loan_scores JOIN loan_train USING (profile_id)
    WHERE isfinite(logit)"""

_OUTCOMES = f"""
    SELECT model_name, threshold_percent, count(*) AS n,
        count(*) FILTER (flagged AND risk_flag = 1) AS tp,
        count(*) FILTER (flagged AND risk_flag = 0) AS fp,
        count(*) FILTER (NOT flagged AND risk_flag = 1) AS fn,
        {share("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM (SELECT *, 1 / (1 + exp(-logit)) > threshold_percent / 100 AS flagged
          FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_percent FROM ({_LABELLED})))
    GROUP BY model_name, threshold_percent"""

BINARY_METRICS = f"""
SELECT model_name, threshold_percent, n AS row_count, 1 - (fp + fn) / n AS accuracy,
    100 * (fp + fn) / n AS error_percent, {share("tp", "tp + fp")} AS "precision",
    {share("tp", "tp + fn")} AS recall, f1
FROM ({_OUTCOMES}) WHERE threshold_percent IN (50, 65)
"""

CONFUSION_COUNTS = f"""
SELECT model_name, cell // 2 AS risk_flag, cell % 2 AS predicted,
    count(*) FILTER (cell = 2 * actual + (logit > 0)::INT) AS row_count
FROM (SELECT model_name, logit, risk_flag AS actual, unnest([0, 1, 2, 3]) AS cell
      FROM ({_LABELLED}))
GROUP BY model_name, cell
"""

AREA_UNDER_CURVE = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY logit)
        + (count(*) OVER (PARTITION BY model_name, logit) - 1) / 2 AS middle_rank
    FROM ({_LABELLED}))
SELECT model_name, count(*) FILTER (risk_flag = 1) AS positives,
    count(*) FILTER (risk_flag = 0) AS negatives,
    (sum(middle_rank * risk_flag) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY model_name
"""

ERRORS_BY_THRESHOLD = f"""
SELECT model_name, threshold_percent, tp AS true_positives, fp AS false_positives,
    fn AS false_negatives, f1
FROM ({_OUTCOMES}) WHERE threshold_percent < 90
"""

BEST_THRESHOLDS = f"""
WITH outcomes AS (
    SELECT *, max(f1) FILTER (threshold_percent = 50) OVER (PARTITION BY model_name) AS f1_at_half
    FROM ({_OUTCOMES}))
SELECT model_name, grid, threshold_percent, f1, f1_at_half
FROM (SELECT *, 'coarse' AS grid FROM outcomes WHERE threshold_percent % 5 = 0
      UNION ALL SELECT *, 'fine' FROM outcomes WHERE threshold_percent < 90)
QUALIFY row_number() OVER (PARTITION BY model_name, grid ORDER BY f1 DESC, threshold_percent) = 1
"""

MEAN_LOSSES = f"""
WITH losses AS (
    SELECT *, CASE WHEN risk_flag = 1 THEN -logit ELSE logit END AS z,
        CASE WHEN z > 40 THEN z ELSE ln(1 + exp(z)) END AS b
    FROM ({_LABELLED}))
SELECT model_name, count(*) AS row_count, avg(b) AS log_loss,
    avg(CASE WHEN risk_flag = 1 THEN 7.6 * b ELSE b END) AS weighted_log_loss,
    avg(0.25 * pow(1 - exp(-b), 2) * b) AS focal_loss
FROM losses GROUP BY model_name
"""

LATEST_SCORES = """
SELECT * FROM loan_scores WHERE isfinite(logit)
QUALIFY row_number() OVER (
    PARTITION BY model_name, profile_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

TEST_DECISIONS = f"""
SELECT model_name, profile_id, (logit > 0)::INT AS predicted FROM ({LATEST_SCORES})
WHERE profile_id IN (SELECT profile_id FROM loan_test)
"""

UNSCORED_APPLICATIONS = """
SELECT * FROM loan_test
WHERE profile_id NOT IN (SELECT profile_id FROM loan_scores WHERE isfinite(logit))
"""
