"""Keeping the statistics behind scaling and target encoding up to date as rows arrive.

Both are streaming forms of the aggregates that batch fitting uses. Their state has one row per
column or level, and the current statistics are stored after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabloom.features.lookups import label_totals, smoothed_mean, with_level_means
from tabloom.jobs import job
from tabloom.operators.cleaning import fill_constant
from tabloom.operators.columns import (
    drop_unlabelled,
    restore_column_names,
    unpivot_numeric,
)
from tabloom.operators.profiling import summarize_unpivoted
from tabloom.operators.sizing import cached
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import tables as trips
from tabloom.plans.trips.recipes import MISSING, WEAK_SMOOTHING, TARGET_ENCODED_COLS
from tabloom.sources.storage import Location, resolve_location
from tabloom.sources.versions import StoredTable
from tabloom.streaming.runner import (
    create_stream_session,
    start_stream,
    read_table_stream,
)


@job
def stream_loan_scaler_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new applications and return each measure's counts, mean and standard deviation."""
    output_root = resolve_location(spark, output_dir, "stream_loan_scaler_statistics")
    # Tasks pre-aggregate to one row per measure and the state is nine rows: one partition suffices.
    stream_session = create_stream_session(spark, {"spark.sql.shuffle.partitions": "1"})
    applications = read_table_stream(
        stream_session,
        input_dir,
        loans.TRAIN_TABLE.only(loans.MEASURE_COLS),
        output_root,
    )
    start_scaler_statistics(applications, output_root).awaitTermination()
    return StoredTable(output_root / "statistics").read()


def start_scaler_statistics(
    applications: DataFrame, output_root: Location, interval: str | None = None
) -> StreamingQuery:
    """Start a query that keeps ``statistics`` equal to a batch aggregation of all input so far."""
    summary = summarize_unpivoted(unpivot_numeric(applications, loans.MEASURE_COLS))
    statistics = restore_column_names(summary, loans.MEASURE_COLS).drop(
        "minimum", "maximum"
    )
    table = StoredTable(output_root / "statistics")
    return start_stream(statistics, output_root, table.replace, "complete", interval)


@job
def stream_trip_target_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new labelled trips and return target encodings for country, activity and purpose."""
    output_root = resolve_location(spark, output_dir, "stream_trip_target_encoding")
    table = trips.TRAIN_TABLE.only([*TARGET_ENCODED_COLS, trips.LABEL])
    start_target_encoding(
        read_table_stream(spark, input_dir, table, output_root), output_root
    ).awaitTermination()
    return StoredTable(output_root / "encoding").read()


def start_target_encoding(
    trips_df: DataFrame, output_root: Location, interval: str | None = None
) -> StreamingQuery:
    """Start a query that rewrites all of ``encoding``, since each batch shifts the global mean."""
    labelled = fill_constant(
        drop_unlabelled(trips_df, trips.LABEL), TARGET_ENCODED_COLS, MISSING
    )
    encoded = smoothed_mean(WEAK_SMOOTHING)

    def write_encoding(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            means, _ = with_level_means(batch_df)
            encoding = means.withColumn("encoded", encoded).drop("prior")
            StoredTable(output_root / "encoding").replace(encoding, batch_id)

    totals = label_totals(labelled, TARGET_ENCODED_COLS, trips.LABEL)
    return start_stream(totals, output_root, write_encoding, "complete", interval)
