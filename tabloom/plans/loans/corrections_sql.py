"""DuckDB reference query for `corrections`."""

from tabloom.plans.ingestion_sql import LOAN_RECORDS_WITH_LINEAGE

CORRECTED_APPLICANTS = f"""
WITH newest AS (
    SELECT * EXCLUDE (exported_at, line_id, file_name), file_name AS source_file
    FROM ({LOAN_RECORDS_WITH_LINEAGE})
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT * FROM newest
UNION ALL
SELECT *, NULL FROM loan_train WHERE profile_id NOT IN (SELECT profile_id FROM newest)
"""
