"""Following the log of loan scores: current decisions, and daily figures per model.

Neither job sets a watermark, because a score must count however late it is logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tabloom.functions.decisions import apply_threshold
from tabloom.functions.metrics import f1_from_counts
from tabloom.functions.text import flag
from tabloom.jobs import job
from tabloom.operators.columns import column_names
from tabloom.operators.joins import prepare_lookup_table
from tabloom.plans.loans.logged_scores import (
    DECISION_KEY,
    latest_scores,
    filter_finite_scores,
)
from tabloom.plans.loans.networks import STRICT_THRESHOLD
from tabloom.plans.loans.tables import ID, LABEL, SCORE_LOG, TRAIN_TABLE
from tabloom.sources.storage import Location, resolve_location, get_scratch_location
from tabloom.sources.versions import KeyedTable
from tabloom.streaming.runner import (
    deduplicate_stream,
    create_stream_session,
    start_stream,
    read_table_stream,
)

_DAY_KEY = ["model_name", "score_date"]
_SECONDS_PER_DAY = 86_400
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@job
def stream_loan_decision_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new score log entries and return each model's current decision per applicant.

    Each decision applies the strict threshold to the latest score. A late-arriving row never
    overwrites a newer one.
    """
    output_root = resolve_location(spark, output_dir, "stream_loan_decision_upsert")
    score_log = read_table_stream(spark, input_dir, SCORE_LOG, output_root)
    start_decision_upsert(score_log, output_root).awaitTermination()
    return get_decision_table(output_root).read()


def get_decision_table(output_root: Location) -> KeyedTable:
    """Return the decision table, keyed by model and applicant."""
    return KeyedTable(output_root / "decisions", DECISION_KEY, latest_scores)


def start_decision_upsert(
    score_log: DataFrame, output_root: Location, interval: str | None = None
) -> StreamingQuery:
    """Start a stateless query that upserts each micro-batch of scores into the decision table."""
    predicted = apply_threshold("logit", STRICT_THRESHOLD, logits=True).alias(
        "predicted"
    )
    decisions = filter_finite_scores(score_log).select(
        *DECISION_KEY, "score_id", "scored_at", "logit", predicted
    )
    return start_stream(
        decisions, output_root, get_decision_table(output_root).merge, interval=interval
    )


@job
def stream_loan_daily_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new score log entries and return volume and quality metrics per model and UTC day.

    Accuracy and F1 cover only labelled applicants, and are null if there are none. State is kept
    in RocksDB, so its size is limited by executor disk rather than memory.
    """
    output_root = resolve_location(spark, output_dir, "stream_loan_daily_metrics")
    labels = TRAIN_TABLE.only([ID, LABEL]).read(spark, input_dir)
    stream_session = create_stream_session(
        spark, {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    )
    score_log = read_table_stream(stream_session, input_dir, SCORE_LOG, output_root)
    start_daily_metrics(score_log, labels, output_root).awaitTermination()
    metric_cols = ["row_count", "flagged_count", "labelled_count", "accuracy", "f1"]
    return get_daily_metrics_table(output_root).read().select(*_DAY_KEY, *metric_cols)


def get_daily_metrics_table(output_root: Location) -> KeyedTable:
    """The stored daily figures, with the counts from which late rows revise them."""
    return KeyedTable(output_root / "daily_figures", _DAY_KEY, _aggregate_daily_metrics)


def start_daily_metrics(
    score_log: DataFrame,
    labels: DataFrame,
    output_root: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch's new log entries into the daily metrics table.

    The deduplication state retains every entry. The label join shuffles only the micro-batch,
    which is pre-aggregated by applicant to avoid skew from frequently scored applicants.
    """
    # Counting days from the epoch gives the UTC date in any session time zone.
    utc_date = date_from_unix_date(
        floor(unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    )
    is_flagged = (col("logit") > 0).alias("is_flagged")
    scores = filter_finite_scores(score_log).withColumn("score_date", utc_date)
    entries = deduplicate_stream(scores.select("score_id", *_DAY_KEY, ID, is_flagged))
    outcomes = prepare_lookup_table(
        labels, ID, get_scratch_location(output_root.spark, "labels").path
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_daily_metrics_table(output_root).merge(
            labelled_counts(batch_df, outcomes), batch_id
        )

    return start_stream(entries, output_root, merge_batch, "update", interval)


def labelled_counts(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join log entries to outcomes and return each applicant's partial counts by model and day."""
    is_flagged = col("is_flagged")
    is_default = col(LABEL) == 1
    conditions = {
        "row_count": lit(True),
        "flagged_count": is_flagged,
        "labelled_count": is_default.isNotNull(),
        "correct_count": is_flagged == is_default,
        "default_count": is_default,
        "flagged_default_count": is_flagged & is_default,
        "flagged_labelled_count": is_flagged & is_default.isNotNull(),
    }
    applicant_counts = (
        entries.groupBy(*_DAY_KEY, ID, is_flagged).count().join(outcomes, ID, "left")
    )
    count_exprs = (
        (flag(cond) * col("count")).alias(name) for name, cond in conditions.items()
    )
    return applicant_counts.select(*_DAY_KEY, *count_exprs)


def _aggregate_daily_metrics(counts: DataFrame) -> DataFrame:
    f1 = f1_from_counts(
        "flagged_default_count", "default_count", "flagged_labelled_count"
    )
    return (
        counts.groupBy(*_DAY_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in column_names(counts, contains="_count")
            )
        )
        .withColumn("accuracy", try_divide("correct_count", "labelled_count"))
        .withColumn("f1", when(col("labelled_count") > 0, f1))
    )
