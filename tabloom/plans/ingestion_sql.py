"""DuckDB reference queries for `ingestion`."""

from tabloom.functions.fields import NULL_TOKENS
from tabloom.plans.fragments_sql import render_per_column
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import tables as trips

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|-?inf"


def _fields(lines_table: str, field_count: int) -> str:
    """Build a query for lines with `field_count` fields, unquoting them into the list ``f``."""
    return f"""
        SELECT *, list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda t: CASE WHEN t[1] = '"' THEN replace(t[2:-2], '""', '"') ELSE t END),
            lambda t: CASE WHEN t NOT IN {NULL_TOKENS} THEN t END) AS f
        FROM {lines_table} WHERE line_no > 1 AND len(f) = {field_count}"""


def _parsed_records_query(lines_table: str, types: dict[str, str]) -> str:
    casts, checks = [], []
    for n, (name, data_type) in enumerate(types.items(), 1):
        casts.append(f"try_cast(f[{n}] AS {data_type}) AS {name}")
        if data_type != "string":
            pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
            is_parseable = (
                f"regexp_full_match(f[{n}], '{pattern}') AND {name} IS NOT NULL"
            )
            checks.append(f"(f[{n}] IS NULL OR {is_parseable})")
    return f"""
        SELECT exported_at, line_id, file_name, {", ".join(casts)}
        FROM ({_fields(lines_table, len(types))}) WHERE {" AND ".join(checks)}"""


LOAN_RECORDS_WITH_LINEAGE = f"""
SELECT * FROM ({_parsed_records_query("loan_csv_lines", loans.TRAIN_TABLE.types)})
WHERE profile_id IS NOT NULL AND risk_flag IN (0, 1)
"""

LOAN_RECORDS = (
    f"SELECT * EXCLUDE (exported_at, line_id) FROM ({LOAN_RECORDS_WITH_LINEAGE})"
)

TRIP_RECORDS = f"""
SELECT * EXCLUDE (exported_at, line_id) REPLACE (spend_category::INT AS spend_category)
FROM ({_parsed_records_query("trip_csv_lines", {**trips.TRAIN_TABLE.types, trips.LABEL: "double"})})
WHERE trip_id IS NOT NULL AND coalesce(spend_category IN (0, 1, 2), true)
"""

_ALL_FIELDS = " UNION ALL ".join(
    f"""SELECT '{task}' AS task, unnest([{render_per_column("{n}", header)}]) AS column_no,
            unnest([{render_per_column("'{c}'", header)}]) AS column_name, unnest(f) AS t
        FROM ({_fields(f"{task}_csv_lines", len(header))})"""
    for task, header in {
        "loan": loans.TRAIN_TABLE.header,
        "trip": trips.TRAIN_TABLE.header,
    }.items()
)

INFERRED_TYPES = f"""
WITH kinds AS (
    SELECT *, CASE WHEN t IS NULL THEN 'null'
        WHEN regexp_full_match(t, '{_INTEGER_PATTERN}') AND try_cast(t AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(t, '{_DECIMAL_PATTERN}') THEN 'decimal' ELSE 'text' END AS kind
    FROM ({_ALL_FIELDS}))
SELECT task, column_no, column_name,
    {render_per_column("count(*) FILTER (kind = '{c}') AS {c}_count", ["null", "integer", "decimal", "text"])},
    CASE WHEN text_count > 0 THEN 'string'
         WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
         ELSE 'double' END AS inferred_type
FROM kinds GROUP BY task, column_no, column_name
"""
