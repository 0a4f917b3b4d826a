"""Column profiling shared by the loan and trip jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabloom.operators.columns import column_names
from tabloom.operators.profiling import profile_nulls, compute_quartiles, table_info
from tabloom.operators.sizing import checkpoint_dataframe
from tabloom.session import run_concurrently
from tabloom.sources.outputs import JobOutput

COUNT_STATS = ["data_type", "row_count", "missing_count", "missing_percent"]
SUMMARY_STATS = ["mean", "std", "minimum", "q1", "median", "q3", "maximum"]


def profile_columns(df: DataFrame, output: JobOutput, report_name: str) -> DataFrame:
    """Compute `COUNT_STATS` for all columns and `SUMMARY_STATS` for numeric columns.

    Also writes table-level totals to the `report_name` report.
    """

    def count_and_report() -> DataFrame:
        counts_df = checkpoint_dataframe(profile_nulls(df, with_moments=True))
        output.report(report_name, table_info(counts_df))
        return counts_df

    counts_df, quartiles_df = run_concurrently(
        df.sparkSession,
        count_and_report,
        lambda: compute_quartiles(df, column_names(df, "numeric")),
    )
    return counts_df.join(quartiles_df, "column_name", "left")
