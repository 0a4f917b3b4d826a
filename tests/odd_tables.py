"""Write a copy of the sample tables with edge-case rows added. All added rows are synthetic."""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[dict]

# The emoji sorts last by code point, but before the ligature by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a.b",
    "`tick`",
    'quote"',
    "back\\slash",
    "Missing",
    "\ufb01",
    "\U0001f600",
]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Write all ten tables, storing the score logs and training trips as multi-file datasets."""
    transforms = {
        "loan_train": _add_loan_edge_cases,
        "loan_test": _add_loan_edge_cases,
        "trip_train": lambda rows: _add_hot_key_duplicates(_add_trip_edge_cases(rows)),
        "trip_test": _add_trip_edge_cases,
        "loan_csv_lines": _csv_lines,
        "trip_csv_lines": _csv_lines,
        "loan_scores": _add_loan_score_edge_cases,
        "trip_scores": _add_trip_score_edge_cases,
        "saved_features": lambda rows: rows[::-1],
        "saved_weights": lambda rows: rows[::-1],
    }
    for name, transform in transforms.items():
        original = pq.read_table(source / f"{name}.parquet")
        transformed = pa.Table.from_pylist(
            transform(original.to_pylist()), original.schema
        )
        path = target / f"{name}.parquet"
        if name in ("loan_scores", "trip_scores", "trip_train"):
            write_parquet_parts(transformed, path, parts=4)
        else:
            pq.write_table(transformed, path)


def write_parquet_parts(
    rows: pa.Table, folder: Path, parts: int, prefix: str = "part"
) -> None:
    """Distribute rows round-robin across the part files of a Parquet directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for part in range(parts):
        pq.write_table(rows[part::parts], folder / f"{prefix}-{part}.parquet")


def write_csv_files(lines: pd.DataFrame, folder: Path) -> None:
    """Reconstruct the source CSV files from a landing table of raw lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, file_lines in lines.sort_values("line_no").groupby("file_name"):
        (folder / name).write_text(
            "".join(file_lines.line_text + "\n"), encoding="utf-8"
        )


def _add_edge_case_rows(rows: Rows, overrides: list[dict]) -> Rows:
    """Append a row of null features and one copy of the first row per override, with new IDs."""
    template = rows[0]
    id_column = next(iter(template))
    nulls = {
        name: None for name in template if name not in ("risk_flag", "spend_category")
    }
    return rows + [
        {**template, **override, id_column: f"{template[id_column]}, odd {index} "}
        for index, override in enumerate([nulls, *overrides])
    ]


def _add_loan_edge_cases(rows: Rows) -> Rows:
    return _add_edge_case_rows(
        rows,
        [
            {"annual_earnings": -1, "active_accounts": -1, "repay_period": -1},
            {"annual_earnings": -1, "requested_sum": 0},
            {"annual_earnings": -500, "requested_sum": -20},
            {"offer_rate": math.nan, "debt_factor": math.inf, "requested_sum": 0},
            {"offer_rate": -0.0, "debt_factor": -math.inf},
            {"offer_rate": 0.0, "family_obligation": "YES"},
            *({"work_category": text} for text in EDGE_CASE_STRINGS),
        ],
    )


def _add_trip_edge_cases(rows: Rows) -> Rows:
    return _add_edge_case_rows(
        rows,
        [
            {"num_females": math.inf, "num_males": math.nan},
            {"num_females": 0.0, "num_males": -1e-6},
            {
                "num_females": -9999.0,
                "mainland_stay_nights": 7000,
                "island_stay_nights": -3,
            },
            {"arrival_weather": "\u3000, Sunny ,\u202f", "total_trip_days": " nan"},
            {
                "main_activity": "\xa0Widlife Tourism\t",
                "days_booked_before_trip": "NaN",
            },
            *({"country": text, "info_source": text} for text in EDGE_CASE_STRINGS),
        ],
    )


def _add_hot_key_duplicates(rows: Rows) -> Rows:
    """Simulate data skew by duplicating the first row until it makes up a third of all rows."""
    return rows + rows[:1] * (len(rows) // 2)


def _add_loan_score_edge_cases(rows: Rows) -> Rows:
    template = rows[0]
    max_id = max(row["score_id"] for row in rows)
    logits = [
        0.0,
        -0.0,
        1e4,
        -1e4,
        math.nan,
        math.inf,
        None,
        *(n / 40 - 3 for n in range(250)),
    ]
    hot_key_rows = [
        {
            **template,
            "score_id": max_id + index,
            "logit": logit,
            "scored_at": template["scored_at"] - timedelta(hours=index // 2 * 7),
        }
        for index, logit in enumerate(logits, 1)
    ]
    renamed_model_rows = [
        {**row, "score_id": -index, "model_name": "007" if index % 2 else "a/b=c %"}
        for index, row in enumerate(rows[:200], 1)
    ]
    return _add_hot_key_duplicates(rows + hot_key_rows + renamed_model_rows + rows[:20])


def _add_trip_score_edge_cases(rows: Rows) -> Rows:
    logit_arrays = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0, 4.0],
        [1.0, None, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    logit_arrays += [[2.0, 2.0, 2.0], [1000.0, 0.0, -1000.0], [-0.0, 0.0, -1.0]]
    edge_case_rows = [
        {
            **rows[0],
            "score_id": -n,
            "run_name": "odd",
            "epoch_no": 3 * n,
            "logits": logits,
        }
        for n, logits in enumerate(logit_arrays * 3, 1)
    ]
    return _add_hot_key_duplicates(rows + edge_case_rows)


def _csv_lines(rows: Rows) -> Rows:
    header = rows[0]
    record = next(
        row["line_text"] for row in rows[1:] if '"' not in row["line_text"]
    ).split(",")
    fields = [
        "",
        '""',
        '"NA"',
        " 1",
        "+1",
        "-0",
        "1.0",
        "1.",
        ".5",
        "1e0",
        "1e999",
        "inf",
        "-inf",
    ]
    fields += [
        "Infinity",
        "1d",
        "0x1",
        "\u0661",
        str(2**63),
        str(-(2**63)),
        '"a,""b"""',
        "#x\\",
    ]
    lines = [
        "",
        " ",
        ",",
        ",".join(record[:-1]),
        ",".join([*record, ""]),
        header["line_text"],
    ]
    for index in (0, 4, 7, 12, len(record) - 1):
        lines += [
            ",".join([*record[:index], field, *record[index + 1 :]]) for field in fields
        ]
    max_id = max(row["line_id"] for row in rows)
    return rows + [
        {
            **header,
            "line_id": max_id + n,
            "file_name": "odd.csv",
            "line_no": n,
            "line_text": text,
        }
        for n, text in enumerate([header["line_text"], *lines], 1)
    ]
