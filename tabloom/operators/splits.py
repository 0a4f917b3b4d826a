"""Train/test unions and exact-size sampling.

Sampling selects the ids with the lowest seeded hashes. Only the cutoff hash has to be found, by
counting ids per hash prefix. Membership is then a row-level predicate: it needs no sort or join, is
independent of row order and partitioning, and assigns all rows with the same id to the same split.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from tabloom.errors import InputError
from tabloom.functions.columns import as_column
from tabloom.operators.balance import MAX_CLASSES
from tabloom.operators.sizing import collect_bounded

SPLIT = "split"
TRAIN = "train"
TEST = "test"
HELD_OUT = "held_out"
DEFAULT_SEED = 42

PREFIX_BITS = 10
MAX_BORDER_IDS = 200_000


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets by column name, adding a leading ``split`` column."""
    tagged_train = train.select(lit(TRAIN).alias(SPLIT), "*")
    tagged_test = test.select(lit(TEST).alias(SPLIT), "*")
    return tagged_train.unionByName(tagged_test, allowMissingColumns=True)


def filter_split(df: DataFrame, name: str) -> DataFrame:
    """Return one split of a `union_splits` result. The other split is not scanned."""
    return df.filter(col(SPLIT) == name)


def is_training_row(df: DataFrame) -> Column:
    """Return a predicate matching training rows, or all rows if there is no ``split`` column."""
    return col(SPLIT) == TRAIN if SPLIT in df.columns else lit(True)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows that match `is_training_row`."""
    return df.filter(is_training_row(df))


def sample_exact(
    df: DataFrame, id_column: str, fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly ``round(fraction * n)`` of the n rows as ``sampled``. Ids must be unique."""
    exact_fraction = _to_exact_fraction(fraction)

    def compute_quotas(sizes: Mapping[Any, int]) -> dict[Any, int]:
        return {
            stratum: round(exact_fraction * size) for stratum, size in sizes.items()
        }

    return df.withColumn(
        "sampled", _draw(df, id_column, lit(True), compute_quotas, seed, copies=False)
    )


def stratified_holdout_condition(
    df: DataFrame,
    id_column: str,
    label: str,
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    copies: bool = False,
) -> Column:
    """Return a stratified holdout predicate for ``ceil(test_size * n)`` of the n labelled ids.

    The predicate works on any DataFrame with the id and label columns and is false for unlabelled
    rows. Set `copies` if ids can be duplicated, so that each id is counted once.
    """
    test_fraction = _to_exact_fraction(test_size)
    return _draw(
        df,
        id_column,
        as_column(label),
        lambda sizes: allocate_class_quotas(sizes, test_fraction),
        seed,
        copies,
    )


def stratified_split(
    df: DataFrame,
    id_column: str,
    label: str,
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
    copies: bool = False,
) -> DataFrame:
    """Add a ``held_out`` flag computed by `stratified_holdout_condition`."""
    return df.withColumn(
        HELD_OUT,
        stratified_holdout_condition(df, id_column, label, test_size, seed, copies),
    )


def allocate_class_quotas(sizes: Mapping[Any, int], share: Fraction) -> dict[Any, int]:
    """Allocate ``ceil(share * n)`` samples by largest remainder. Ties go to the lower label."""
    total = sum(sizes.values())
    sample_size = math.ceil(share * total)
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _to_exact_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))


def _draw(
    df: DataFrame,
    id_column: str,
    stratum: Column,
    quota_fn: Callable[[Mapping[Any, int]], Mapping[Any, int]],
    seed: int,
    copies: bool,
) -> Column:
    row_id = as_column(id_column)
    id_hash = xxhash64(lit(seed), row_id)
    ids = df.select(
        stratum.alias("stratum"), id_hash.alias("ticket"), row_id.alias("id")
    )
    ids = ids.filter(col("stratum").isNotNull())
    cutoffs = _find_stratum_cutoffs(ids.distinct() if copies else ids, quota_fn)
    conditions = [
        stratum.eqNullSafe(value)
        & ((id_hash < cutoff_hash) | ((id_hash == cutoff_hash) & (row_id <= cutoff_id)))
        for value, (cutoff_hash, cutoff_id) in cutoffs.items()
    ]
    return reduce(or_, conditions, lit(False))


def _find_stratum_cutoffs(
    ids: DataFrame, quota_fn: Callable[[Mapping[Any, int]], Mapping[Any, int]]
) -> dict[Any, tuple[int, Any]]:
    """Return the (hash, id) cutoff at which each stratum reaches its quota.

    Each pass buckets the candidates by a longer hash prefix and keeps only the bucket containing
    the cutoff, until few enough candidates remain to sort on the driver.
    """
    candidates, remaining_quotas = ids, None
    for shift in range(64 - PREFIX_BITS, -1, -PREFIX_BITS):
        prefix = shiftright("ticket", shift)
        bucket_counts = collect_bounded(
            candidates.groupBy("stratum", prefix).count(),
            MAX_CLASSES << PREFIX_BITS,
            "pairs of class and hash prefix; the label has too many classes",
        )
        if remaining_quotas is None:
            sizes = Counter()
            for stratum, _, size in bucket_counts:
                sizes[stratum] += size
            remaining_quotas = {
                stratum: quota for stratum, quota in quota_fn(sizes).items() if quota
            }

        boundary_filters, candidate_count = {}, 0
        for stratum, bucket, size in sorted(bucket_counts):
            if stratum not in remaining_quotas or stratum in boundary_filters:
                continue
            if remaining_quotas[stratum] > size:
                remaining_quotas[stratum] -= size
            else:
                boundary_filters[stratum] = (col("stratum") == stratum) & (
                    prefix == bucket
                )
                candidate_count += size
        candidates = ids.filter(reduce(or_, boundary_filters.values(), lit(False)))
        if candidate_count <= MAX_BORDER_IDS:
            return _select_by_rank(candidates, remaining_quotas)
    raise InputError(
        "Too many rows share one id to draw an exact sample; ids must be unique."
    )


def _select_by_rank(
    candidates: DataFrame, ranks: Mapping[Any, int]
) -> dict[Any, tuple[int, Any]]:
    sorted_by_stratum = defaultdict(list)
    for stratum, id_hash, row_id in sorted(candidates.collect()):
        sorted_by_stratum[stratum].append((id_hash, row_id))
    return {
        stratum: sorted_by_stratum[stratum][rank - 1] for stratum, rank in ranks.items()
    }
