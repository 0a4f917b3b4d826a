"""SQL fragments shared by the DuckDB reference queries.

In templates, ``{c}`` is the column name and ``{n}`` is its 1-based position.
"""

from __future__ import annotations

from collections.abc import Iterable

FINITE = "CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"
OVER_TRAIN_ROWS = "FILTER (WHERE split = 'train') OVER ()"
MEDIAN_IMPUTED = f"coalesce({FINITE}, median({FINITE}) {OVER_TRAIN_ROWS}, 0) AS {{c}}"
SCALED = f"""({{c}} - avg({{c}}) {OVER_TRAIN_ROWS})
    / CASE WHEN min({{c}}) {OVER_TRAIN_ROWS} = max({{c}}) {OVER_TRAIN_ROWS} THEN 1
           ELSE stddev_pop({{c}}) {OVER_TRAIN_ROWS} END AS {{c}}"""


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column and join the results with `separator`."""
    return separator.join(
        template.format(c=name, n=n) for n, name in enumerate(columns, 1)
    )


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Render the query template for each column and combine the queries with UNION ALL."""
    return render_per_column(template, columns, " UNION ALL ")


def share(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def column_summary_query(table: str, types: dict[str, str]) -> str:
    """Build a query for each column's missing count, distinct count and summary statistics."""
    summaries = []
    for name, data_type in types.items():
        numeric_expr = (
            "NULL::DOUBLE" if data_type == "string" else FINITE.format(c=name)
        )
        value_expr = name if data_type == "string" else numeric_expr
        summaries.append(f"""
            SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
                count(*) - count(v) AS missing_count,
                100 * (count(*) - count(v)) / nullif(count(*), 0) AS missing_percent,
                count(DISTINCT v) AS distinct_count, avg(x) AS mean, stddev_samp(x) AS std,
                min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                quantile_cont(x, 0.75) AS q3, max(x) AS maximum
            FROM (SELECT {value_expr} AS v, {numeric_expr} AS x FROM {table})""")
    return " UNION ALL ".join(summaries)


def correlation_query(table: str) -> str:
    """Build a pairwise Pearson correlation query over ``row_no``, ``column_name`` and ``x``."""
    non_null = "FILTER (WHERE a.x IS NOT NULL AND b.x IS NOT NULL)"
    return f"""
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) {non_null} AS pair_count,
            CASE WHEN min(a.x) {non_null} < max(a.x) {non_null} AND min(b.x) {non_null} < max(b.x) {non_null}
                 THEN corr(a.x, b.x) END AS correlation
        FROM {table} a JOIN {table} b USING (row_no) GROUP BY ALL"""


def classification_report_query(class_counts: str, keys: str) -> str:
    """Build a classification report query from per-class counts.

    The input needs the `keys` columns plus ``class``, ``support``, ``predicted`` and ``correct``.
    """
    return f"""
        WITH scores AS (
            SELECT *, {share("correct", "predicted")} AS p, {share("correct", "support")} AS r,
                {share("2 * correct", "support + predicted")} AS f
            FROM {class_counts})
        SELECT {keys}, class::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, support
        FROM scores
        UNION ALL SELECT {keys}, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT
        FROM scores GROUP BY {keys}
        UNION ALL SELECT {keys}, 'weighted', {render_per_column("sum({c} * support) / sum(support)", "prf")},
            sum(support)::BIGINT
        FROM scores GROUP BY {keys}
        UNION ALL SELECT {keys}, 'accuracy', {render_per_column("sum(correct) / sum(support)", "prf")},
            sum(support)::BIGINT
        FROM scores GROUP BY {keys}"""


def saved_features_query(
    source: str,
    task: str,
    numeric_columns: Iterable[str],
    string_columns: Iterable[str],
) -> str:
    """Build a query that adds ``features`` to `source`, as defined in ``saved_features``."""
    cases = render_per_column(f"WHEN '{{c}}' THEN {FINITE}", numeric_columns, " ")
    numeric_expr = f"coalesce(CASE i.source_column {cases} END, 0)"
    string_expr = (
        "CASE i.source_column "
        + render_per_column("WHEN '{c}' THEN {c}", string_columns, " ")
        + " END"
    )
    return f"""
        SELECT * EXCLUDE (inputs), list_transform(inputs, lambda i: (
            CASE i.kind WHEN 'number' THEN {numeric_expr} WHEN 'log' THEN ln(1 + greatest({numeric_expr}, 0))
                ELSE coalesce({string_expr} = i.level_text, false)::INT END - i.center) / i.spread
        ) AS features
        FROM (SELECT *, (SELECT list(s ORDER BY input_no) FROM saved_features s
                         WHERE task = '{task}') AS inputs FROM {source})"""


def saved_model_output_query(source: str, model_name: str, layers: int) -> str:
    """Build a query that replaces ``features`` with the outputs of a saved model's last layer."""
    linear = "list_dot_product(u.weights, features) + u.bias"
    hidden = f"""greatest(0,
        ({linear} - u.norm_mean) / sqrt(u.norm_var + 0.00001) * u.norm_gain + u.norm_shift)"""
    query = f"SELECT * FROM {source}"
    for layer_no in range(1, layers + 1):
        output = hidden if layer_no < layers else linear
        query = f"""
            SELECT * EXCLUDE (units, features),
                list_transform(units, lambda u: {output}) AS features
            FROM (SELECT *, (SELECT list(w ORDER BY unit_no) FROM saved_weights w
                             WHERE model_name = '{model_name}' AND layer_no = {layer_no}) AS units
                  FROM ({query}))"""
    return query
