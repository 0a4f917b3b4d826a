"""DuckDB SQL reference query for the `sampling` job that involves no random selection."""

ROW_WEIGHTS = """
SELECT profile_id, risk_flag,
    count(*) OVER () / (count(DISTINCT risk_flag) OVER () * count(*) OVER of_class)
        AS balanced_weight,
    count(*) FILTER (risk_flag = 0) OVER () / count(*) OVER of_class AS imbalance_weight
FROM loan_train WINDOW of_class AS (PARTITION BY risk_flag)
"""
