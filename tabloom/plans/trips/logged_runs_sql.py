"""DuckDB SQL equivalents of the `logged_runs` jobs."""

from tabloom.plans.fragments_sql import classification_report_query

_SCORED = """
    SELECT run_name, epoch_no, spend_category AS actual,
        list_position(logits, list_max(logits)) - 1 AS guess,
        list_transform(logits, lambda z: z - list_max(logits)) AS gaps,
        ln(list_sum(list_transform(gaps, lambda z: exp(z)))) AS log_total
    FROM trip_scores JOIN (SELECT DISTINCT trip_id, spend_category FROM trip_train) USING (trip_id)
    WHERE spend_category IS NOT NULL AND len(logits) = 3
        AND len(list_filter(logits, lambda z: isfinite(z))) = 3"""

_CLASSES = f"""
    SELECT run_name, epoch_no, class, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (guess = class) AS predicted,
        count(*) FILTER (guess = class AND actual = class) AS correct
    FROM (SELECT *, unnest(list_distinct([actual, guess])) AS class FROM ({_SCORED}))
    GROUP BY ALL"""

_WEIGHTED_F1 = f"""
    SELECT run_name, epoch_no,
        sum(support * 2 * correct / (support + predicted)) / sum(support) AS weighted_f1
    FROM ({_CLASSES}) GROUP BY ALL"""

EPOCH_METRICS = f"""
SELECT run_name, epoch_no, count(*) AS row_count, avg((guess = actual)::INT) AS accuracy,
    weighted_f1, avg(log_total - gaps[actual + 1]) AS cross_entropy,
    avg(0.98 * (log_total - gaps[actual + 1]) + 0.02 * (log_total - list_avg(gaps)))
        AS smoothed_cross_entropy
FROM ({_SCORED}) JOIN ({_WEIGHTED_F1}) USING (run_name, epoch_no) GROUP BY ALL
"""

LAST_EPOCH_REPORT = f"""
WITH classes AS (
    SELECT * FROM ({_CLASSES}) QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_name))
SELECT run_name, entry, epoch_no, "precision", recall, f1, support
FROM ({classification_report_query("classes", "run_name, epoch_no")})
"""

STOPPING_DECISIONS = f"""
WITH RECURSIVE epochs AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS step,
        weighted_f1 > 1e-12 + greatest(0, max(weighted_f1) OVER (
            in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS improved
    FROM ({_WEIGHTED_F1}) WINDOW in_order AS (PARTITION BY run_name ORDER BY epoch_no)),
walk AS (
    SELECT DISTINCT run_name, 0::BIGINT AS step, 0 AS unimproved, 0 AS flat, -1e0 AS gained,
        1e0 AS rate_factor
    FROM epochs
    UNION ALL
    SELECT e.run_name, e.step, CASE WHEN improved THEN 0 ELSE unimproved + 1 END,
        CASE WHEN weighted_f1 > 1.0001 * gained THEN 0 ELSE (flat + 1) % 4 END,
        CASE WHEN weighted_f1 > 1.0001 * gained THEN weighted_f1 ELSE gained END,
        CASE WHEN weighted_f1 <= 1.0001 * gained AND flat = 3 THEN rate_factor / 2
             ELSE rate_factor END
    FROM walk w JOIN epochs e ON e.run_name = w.run_name AND e.step = w.step + 1
    WHERE unimproved < 6)
SELECT run_name, epoch_no, weighted_f1, improved,
    coalesce(step = max(step) FILTER (improved) OVER (PARTITION BY run_name), false) AS is_best,
    unimproved = 6 AS is_stop, rate_factor
FROM walk JOIN epochs USING (run_name, step)
"""

BEST_EPOCH_CONFUSION = f"""
WITH best AS (
    SELECT run_name, min(epoch_no) AS epoch_no
    FROM (SELECT * FROM ({_WEIGHTED_F1})
          QUALIFY weighted_f1 >= max(weighted_f1) OVER (PARTITION BY run_name) - 1e-12)
    GROUP BY run_name)
SELECT run_name, cell // 3 AS spend_category, cell % 3 AS predicted, epoch_no,
    count(*) FILTER (cell = 3 * actual + guess) AS row_count
FROM (SELECT *, unnest(range(9))::INT AS cell FROM ({_SCORED}) JOIN best USING (run_name, epoch_no))
GROUP BY run_name, epoch_no, cell
"""
