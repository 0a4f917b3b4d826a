"""DuckDB reference query for the final result of `file_scoring`."""

from tabloom.plans.ingestion_sql import LOAN_RECORDS
from tabloom.plans.loans.saved_models_sql import margins_query

DELIVERY_DECISIONS = f"""
SELECT file_name, profile_id, p AS probability, (margin > 0)::INT AS predicted
FROM ({margins_query(f"({LOAN_RECORDS})", "loan_logistic")})
"""
