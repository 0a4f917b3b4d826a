"""Per-category counts and label statistics for string columns, computed in a single scan.

Categories are raw strings, so case and whitespace matter. Partial aggregation before the shuffle
means that a dominant category costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tabloom.functions.columns import quoted
from tabloom.functions.metrics import count_where
from tabloom.functions.text import NO, YES
from tabloom.operators.columns import (
    drop_unlabelled,
    restore_column_names,
    unpivot_strings,
    append_null_row,
)
from tabloom.operators.splits import is_training_row


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``train_count`` and ``test_count`` per column and category, including null."""
    counts = (
        unpivot_strings(df, columns, keep=[is_training_row(df).alias("is_train")])
        .groupBy("column_no", "level_text")
        .agg(
            count_if("is_train").alias("train_count"),
            count_if(~col("is_train")).alias("test_count"),
        )
    )
    return restore_column_names(counts, columns)


def count_by_category_and_label(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return ``row_count`` for each observed combination of non-null category and label."""
    counts = (
        unpivot_strings(df, columns, keep=[label])
        .filter(col("level_text").isNotNull())
        .groupBy("column_no", "level_text", quoted(label))
        .agg(count("*").alias("row_count"))
    )
    return restore_column_names(counts, columns)


def mean_target_by_category(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return ``row_count`` and ``label_mean`` per non-null category, using labelled rows only."""
    means = (
        unpivot_strings(drop_unlabelled(df, label), columns, keep=[label])
        .filter(col("level_text").isNotNull())
        .groupBy("column_no", "level_text")
        .agg(count("*").alias("row_count"), avg(quoted(label)).alias("label_mean"))
    )
    return restore_column_names(means, columns)


def find_yes_no_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that contain both 'Yes' and 'No' and no other non-null values."""
    category = col("level_text")
    is_yes_no = (
        bool_or(category == YES)
        & bool_or(category == NO)
        & bool_and(category.isin(YES, NO))
    )
    results = unpivot_strings(df, columns).groupBy("column_no").agg(is_yes_no).collect()
    return [
        columns[column_index] for column_index, is_match in sorted(results) if is_match
    ]


def audit_yes_no_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count 'Yes', 'No', null and other values per column; report the most common other value."""
    category = col("level_text")
    is_other = ~category.isin(YES, NO)
    most_common_other = F.min(when(is_other, struct(-col("rows"), category)))[
        "level_text"
    ]
    audit_df = (
        unpivot_strings(
            append_null_row(df.withColumn("_row", lit(1))), columns, keep=["_row"]
        )
        .groupBy("column_no", "level_text")
        .agg(count("_row").alias("rows"))
        .groupBy("column_no")
        .agg(
            count_where(category == YES, "rows").alias("yes_count"),
            count_where(category == NO, "rows").alias("no_count"),
            count_where(category.isNull(), "rows").alias("null_count"),
            count_where(is_other, "rows").alias("other_count"),
            most_common_other.alias("commonest_other"),
        )
        .withColumn("is_valid", col("other_count") == 0)
    )
    return restore_column_names(audit_df, columns)
