"""Exact order statistics without sorting, and cheaper approximate quantiles.

Spark's exact ``percentile`` gathers all distinct values of a column in one task. This module
instead builds histograms for all columns to locate the bin containing each target rank, then
refines only those bins until the rank is a bin's minimum or maximum. Each pass is a scan with a
partial aggregate of bounded size. A million rows take two passes, and the worst case is six.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    get,
    ln,
    percentile_approx,
    posexplode,
    signum,
)

from tabloom.functions.columns import literal_array
from tabloom.operators.columns import (
    restore_column_names,
    unpivot_numeric,
    append_null_row,
)
from tabloom.operators.sizing import create_local_dataframe

# Doubles span 2,098 powers of two with either sign, which bounds the size of the first histogram.
BINS_PER_OCTAVE = 32
# Sub-bins per refinement pass, split across the unresolved bins. Each gets at least MIN_SUB_BINS.
BINS_PER_REFINEMENT = 2**17
MIN_SUB_BINS = 1024
_MIN_EXPONENT = -1075


@dataclass
class OrderStatistics:
    """A column's finite value count and selected values, keyed by zero-based rank."""

    count: int = 0
    values: dict[int, float] = field(default_factory=dict)


class _RankedBin(NamedTuple):
    """A histogram bin of `size` values in ``[low, high]``, with ranks starting at `first_rank`."""

    column_no: int
    first_rank: int
    size: int
    low: float
    high: float


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> dict[str, OrderStatistics]:
    """Find finite values by rank. `get_ranks` maps a column's value count to the target ranks."""
    values_df = unpivot_numeric(df, columns).filter(col("value").isNotNull())
    biased_exponent = ln(F.abs("value")) / math.log(2) - _MIN_EXPONENT
    coarse_bin = signum("value") * floor(biased_exponent * BINS_PER_OCTAVE)
    results = [OrderStatistics() for _ in columns]

    searches = []
    for column_index, histogram in _compute_histograms(
        values_df, "column_no", coarse_bin
    ).items():
        results[column_index].count = sum(size for _, _, size in histogram)
        searches.append(
            (
                _build_ranked_bins(column_index, 0, histogram),
                set(get_ranks(results[column_index].count)),
            )
        )
    while unresolved_bins := _resolve_ranks(searches, results):
        histograms = _refine_bins(values_df, list(unresolved_bins))
        searches = [
            (
                _build_ranked_bins(
                    bin_.column_no, bin_.first_rank, histograms[bin_index]
                ),
                target_ranks,
            )
            for bin_index, (bin_, target_ranks) in enumerate(unresolved_bins.items())
        ]
    return dict(zip(columns, results, strict=True))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles of each column's finite values (None if empty)."""

    def get_adjacent_ranks(count: int) -> list[int]:
        positions = [probability * (count - 1) for probability in probabilities]
        return [*map(math.floor, positions), *map(math.ceil, positions)]

    def interpolate(stats: OrderStatistics, probability: float) -> float | None:
        if not stats.count:
            return None
        position = probability * (stats.count - 1)
        low = stats.values[math.floor(position)]
        high = stats.values[math.ceil(position)]
        return low if low == high else low * (1 - position % 1) + high * (position % 1)

    return {
        name: [interpolate(stats, probability) for probability in probabilities]
        for name, stats in compute_order_statistics(
            df, columns, get_adjacent_ranks
        ).items()
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values (the midpoint for even counts)."""
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles in a single pass using mergeable sketches.

    Each ``estimate`` is one of the column's ``value_count`` finite values, with a rank error of
    at most ``relative_error * value_count``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        unpivot_numeric(append_null_row(df), columns)
        .groupBy("column_no")
        .agg(
            F.count("value").alias("value_count"),
            percentile_approx(
                "value", probabilities, math.ceil(1 / relative_error)
            ).alias("estimates"),
        )
    )
    exploded_df = restore_column_names(estimates_df, columns).select(
        "*",
        posexplode(literal_array(percentiles, "int")).alias(
            "position", "quantile_percent"
        ),
    )
    estimate = get("estimates", "position").alias("estimate")
    return exploded_df.select(
        "column_name", "quantile_percent", "value_count", estimate
    )


_BinStats = tuple[float, float, int]


def _compute_histograms(
    values_df: DataFrame, group_column: str, bin_expr: Column
) -> dict[int, list[_BinStats]]:
    """Return the sorted (min, max, count) of the non-empty bins in each group."""
    counts = values_df.groupBy(group_column, bin_expr).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for group_index, _, low, high, size in counts.collect():
        histograms[group_index].append((low, high, size))
    return {group_index: sorted(bins) for group_index, bins in histograms.items()}


def _refine_bins(
    values_df: DataFrame, bins: Sequence[_RankedBin]
) -> dict[int, list[_BinStats]]:
    """Split each bin into equal-width sub-bins. There is at most one input bin per target rank."""
    bounds_df = create_local_dataframe(
        values_df.sparkSession,
        [
            (bin_index, bin_.column_no, bin_.low, bin_.high)
            for bin_index, bin_ in enumerate(bins)
        ],
        "cell_no int, column_no int, low double, high double",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    in_range_df = values_df.join(broadcast(bounds_df), "column_no").filter(
        value.between(low, high)
    )
    num_sub_bins = max(BINS_PER_REFINEMENT // len(bins), MIN_SUB_BINS)
    return _compute_histograms(
        in_range_df, "cell_no", floor((value - low) / (high - low) * num_sub_bins)
    )


def _build_ranked_bins(
    column_index: int, first_rank: int, histogram: Sequence[_BinStats]
) -> list[_RankedBin]:
    start_ranks = accumulate((size for _, _, size in histogram), initial=first_rank)
    return [
        _RankedBin(column_index, start_rank, size, low, high)
        for (low, high, size), start_rank in zip(histogram, start_ranks, strict=False)
    ]


def _resolve_ranks(
    searches: Iterable[tuple[list[_RankedBin], Iterable[int]]],
    results: Sequence[OrderStatistics],
) -> dict[_RankedBin, list[int]]:
    """Record ranks resolved by a bin's min or max in `results`; return the rest grouped by bin."""
    unresolved_bins = defaultdict(list)
    for bins, ranks in searches:
        for rank in ranks:
            bin_ = bins[bisect_right(bins, rank, key=lambda b: b.first_rank) - 1]
            if rank == bin_.first_rank or bin_.low == bin_.high:
                results[bin_.column_no].values[rank] = bin_.low
            elif rank == bin_.first_rank + bin_.size - 1:
                results[bin_.column_no].values[rank] = bin_.high
            else:
                unresolved_bins[bin_].append(rank)
    return unresolved_bins
