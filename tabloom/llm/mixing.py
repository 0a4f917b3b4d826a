"""Mix data sources to target weights using proportionate-fair scheduling.

Each source's documents are randomly ordered into a token stream and split into fixed-size blocks.
Each block gets a release time and a deadline from its source's weight, and `pfair` interleaves the
blocks earliest deadline first, so every source stays less than one block from its exact share. Only
ids and token counts are shuffled, and every source is distributed across tasks regardless of size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from tabloom.errors import InputError
from tabloom.functions.columns import ColumnLike, as_column
from tabloom.llm.documents import exclude_ids, text_or_empty
from tabloom.llm.offsets import running_offsets
from tabloom.llm.pfair import interleave
from tabloom.llm.tokens import word_count
from tabloom.operators.sizing import (
    checkpoint_dataframe,
    collect_bounded,
    create_local_dataframe,
)
from tabloom.sources.storage import get_scratch_location

MAX_SOURCES = 10_000
_PLAN_SCHEMA = "source string, source_no int, weight double, had bigint, needed bigint"

Weights = Mapping[str, float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    `total_blocks` sets the mixture length; by default it ends when the first source is exhausted.
    A longer mixture repeats sources and is rejected if any source would exceed `max_epochs`.
    `stretch_slots` is the minimum scheduling chunk size per task and does not affect the result.
    """

    block_tokens: int = 2048
    total_blocks: int | None = None
    max_epochs: int = 100
    seed: int = 0
    stretch_slots: int = 2**16

    def __post_init__(self) -> None:
        if min(self.block_tokens, self.max_epochs, self.stretch_slots) < 1:
            raise InputError(
                "A mixture needs a token per block, an epoch and a slot per stretch."
            )
        if (self.total_blocks or 0) < 0:
            raise InputError("A mixture cannot have a negative length.")


def damped_weights(blocks: Mapping[str, int]) -> dict[str, int]:
    """Return weights that scale linearly with size up to the mean, and by square root above it."""
    mean_size = sum(blocks.values()) / max(len(blocks), 1)
    return {
        source: min(size, math.ceil(math.sqrt(size * mean_size)))
        for source, size in blocks.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[str, int]], Weights] = damped_weights,
    settings: MixSettings = MixSettings(),
    token_count_col: ColumnLike | None = None,
) -> DataFrame:
    """Build the mixture, returning one row per document segment within a block.

    `weights` maps each ``source`` to its relative weight, or computes the weights from per-source
    block counts. A document's length is `token_count_col` (word count by default) plus one
    end-of-document token. Read the rows in ``slot`` and ``block_offset`` order, taking ``n_tokens``
    from ``doc_id`` starting at ``first_token``. A source's last block in each ``epoch`` may be
    partial.

    A null source is treated as ``""``. Sources without a weight are excluded. A weighted source
    with no documents raises an error, unless the input is empty, which returns no rows. Null and
    empty texts take one token, and long texts span blocks. Duplicate rows and rows with a null id
    count as documents. Deadline ties are broken by source name. Other columns are ignored.
    """
    spark = docs.sparkSession
    block_tokens = settings.block_tokens
    token_counts = (
        word_count()
        if token_count_col is None
        else as_column(token_count_col).cast("bigint")
    )
    doc_lengths = checkpoint_dataframe(
        docs.select(
            "doc_id",
            text_or_empty("source").alias("source"),
            (greatest(token_counts, lit(0)) + 1).alias("length"),
            xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"),
        )
    )
    token_totals = collect_bounded(
        doc_lengths.groupBy("source").sum("length"), MAX_SOURCES, "sources"
    )
    block_counts = {source: -(-total // block_tokens) for source, total in token_totals}
    shares = _normalise_weights(
        weights(block_counts) if callable(weights) else weights, block_counts
    )
    denominator = math.lcm(*(share.denominator for share in shares.values()))
    integer_weights = [int(share * denominator) for share in shares.values()]

    total_blocks = settings.total_blocks
    if total_blocks is None or not shares:
        total_blocks = min(
            (block_counts[source] // share for source, share in shares.items()),
            default=0,
        )
    schedule = interleave(spark, integer_weights, total_blocks, settings.stretch_slots)
    plan_rows = []
    for source_no, (source, required_blocks) in enumerate(
        zip(shares, schedule.blocks, strict=True)
    ):
        if required_blocks > settings.max_epochs * block_counts[source]:
            raise InputError(
                f"{source!r} would be read more than {settings.max_epochs} times."
            )
        plan_rows.append(
            (
                source,
                source_no,
                float(shares[source]),
                block_counts[source],
                required_blocks,
            )
        )

    plan_df = create_local_dataframe(spark, plan_rows, _PLAN_SCHEMA)
    doc_offsets = running_offsets(doc_lengths, "source", "length", col("draw"))
    segments = _repeat_blocks(
        _split_into_blocks(doc_offsets, block_tokens).join(broadcast(plan_df), "source")
    )
    return segments.join(schedule.turns, ["source_no", "block"]).select(
        "doc_id",
        "source",
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "block_offset",
        "first_token",
        "n_tokens",
    )


def filter_to_mixture(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[str, int]], Weights] = damped_weights,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Filter `docs` to the ids used by `mix_sources`, keeping all columns and repeating no rows.

    Rows with a null id cannot be distinguished in the mixture, so all of them are kept.
    """
    used_ids = mix_sources(docs, weights, settings).select("doc_id")
    unused_ids = docs.select("doc_id").distinct().join(used_ids, "doc_id", "left_anti")
    return exclude_ids(
        docs, get_scratch_location(docs.sparkSession, "unmixed").write_table(unused_ids)
    )


def _normalise_weights(
    weights: Weights, blocks: Mapping[str, int]
) -> dict[str, Fraction]:
    """Return the positive weights as exact fractions that sum to 1, sorted by source name."""
    if not blocks:
        return {}
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise InputError(
            "Weights must be finite and not negative, and one must be positive."
        )
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    if missing_sources := exact_weights.keys() - blocks.keys():
        raise InputError(
            f"These sources have a weight but no documents: {missing_sources}."
        )
    total_weight = sum(exact_weights.values())
    return {
        source: exact_weights[source] / total_weight for source in sorted(exact_weights)
    }


def _split_into_blocks(doc_offsets: DataFrame, block_tokens: int) -> DataFrame:
    """Explode each document into one row per ``block`` it overlaps in its source's token stream."""
    block_range_sql = (
        f"sequence(offset div {block_tokens}, (offset + length - 1) div {block_tokens})"
    )
    block_start = col("block") * block_tokens
    start = greatest("offset", block_start)
    end = least(col("offset") + col("length"), block_start + block_tokens)
    return doc_offsets.withColumn("block", explode(expr(block_range_sql))).withColumns(
        {
            "block_offset": start - block_start,
            "first_token": start - col("offset"),
            "n_tokens": end - start,
        }
    )


def _repeat_blocks(segments: DataFrame) -> DataFrame:
    """Return segments for each source's first ``needed`` blocks, cycling every ``had`` blocks."""
    epochs = expr("sequence(0, (needed - 1 - block) div had)")
    return (
        segments.filter(col("block") < col("needed"))
        .withColumn("epoch", explode(epochs))
        .withColumn("block", col("epoch") * col("had") + col("block"))
    )
