"""DuckDB reference queries for the final results of `score_log`."""

from tabloom.plans.fragments_sql import share
from tabloom.plans.loans.logged_scores_sql import LATEST_SCORES

CURRENT_DECISIONS = f"""
SELECT model_name, profile_id, score_id, scored_at, logit,
    (1 / (1 + exp(-logit)) > 0.65)::INT AS predicted
FROM ({LATEST_SCORES})
"""

DAILY_METRICS = f"""
WITH entries AS (
    SELECT DISTINCT *, (logit > 0)::INT AS guess FROM loan_scores WHERE isfinite(logit))
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS row_count,
    sum(guess)::BIGINT AS flagged_count, count(risk_flag) AS labelled_count,
    avg((guess = risk_flag)::INT) AS accuracy,
    CASE WHEN labelled_count > 0
         THEN {share("2 * sum(guess * risk_flag)", "sum(guess + risk_flag)")} END AS f1
FROM entries LEFT JOIN loan_train USING (profile_id) GROUP BY model_name, score_date
"""
