"""Parallel proportionate-fair scheduling (Baruah et al. 1996) for any number of blocks.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so after
any number of slots each source is less than one block from its exact share.

Slots are split into chunks. The only state carried between chunks is the backlog: one flag per
source, set if its latest released block is still pending. The first pass schedules each chunk with
an empty backlog. Its results determine the true backlogs, which initialise the second pass. The
schedule is identical to a sequential run. Weights are arbitrary-precision integers, never rounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm.tasks import Record, map_rows

# Only backlogs are collected and broadcast, at one byte per source per chunk.
MAX_CHUNKS = 1024
_ASSIGNMENT_SCHEMA = (
    "source_no int, block bigint, release bigint, deadline bigint, slot bigint"
)
_BUFFERED_ASSIGNMENTS = 8192


class SlotAssignment(NamedTuple):
    """The slot assigned to a source's block, with the block's release time and deadline."""

    source_no: int
    block: int
    release: int
    deadline: int
    slot: int


class Schedule(NamedTuple):
    """A DataFrame with one `SlotAssignment` per slot, and the scheduled block count per source."""

    turns: DataFrame
    blocks: list[int]


def interleave(
    spark: SparkSession, weights: Sequence[int], n_slots: int, min_chunk_size: int
) -> Schedule:
    """Schedule the first `n_slots` slots, using a chunk size of at least `min_chunk_size`."""
    chunk_size = max(min_chunk_size, -(-n_slots // MAX_CHUNKS))
    chunks = [
        range(start, min(start + chunk_size, n_slots))
        for start in range(0, n_slots, chunk_size)
    ]
    chunk_ids = spark.range(len(chunks), numPartitions=max(len(chunks), 1))

    def compute_local_backlogs(rows: Iterator[Record]) -> Iterator[tuple[int, bytes]]:
        return ((row["id"], local_backlog(weights, chunks[row["id"]])) for row in rows)

    local_backlogs = sorted(
        map_rows(chunk_ids, compute_local_backlogs, "id bigint, flags binary").collect()
    )
    backlogs = cumulative_backlogs(
        weights, chunks, (row.flags for row in local_backlogs)
    )
    broadcast_backlogs = spark.sparkContext.broadcast(backlogs)

    def assign_slots(rows: Iterator[Record]) -> Iterator[SlotAssignment]:
        for row in rows:
            yield from earliest_deadline_first(
                weights, chunks[row["id"]], broadcast_backlogs.value[row["id"]]
            )

    # Force a sort-merge join: Spark would estimate one row per chunk and broadcast the assignments.
    assignments = map_rows(
        chunk_ids, assign_slots, _ASSIGNMENT_SCHEMA, _BUFFERED_ASSIGNMENTS
    ).hint("merge")
    return Schedule(assignments, _scheduled_counts(weights, n_slots, backlogs[-1]))


def earliest_deadline_first(
    weights: Sequence[int], slots: range, backlog: bytes | None = None
) -> Iterator[SlotAssignment]:
    """Yield the assignments for `slots`. An incomplete `backlog` can leave some slots idle."""
    total_weight = sum(weights)
    next_blocks = enumerate(
        _scheduled_counts(weights, slots.start, backlog or bytes(len(weights)))
    )
    release_queue = sorted(
        (block * total_weight // weights[i], i, block)
        for i, block in next_blocks
        if weights[i]
    )
    ready_queue: list[tuple[int, int, int, int]] = []
    for slot in slots:
        while release_queue and release_queue[0][0] <= slot:
            release, source_no, block = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (
                    _deadline(block, weights[source_no], total_weight),
                    source_no,
                    block,
                    release,
                ),
            )
        if ready_queue:
            deadline, source_no, block, release = heapq.heappop(ready_queue)
            yield SlotAssignment(source_no, block, release, deadline, slot)
            heapq.heappush(
                release_queue,
                (
                    (block + 1) * total_weight // weights[source_no],
                    source_no,
                    block + 1,
                ),
            )


def local_backlog(weights: Sequence[int], slots: range) -> bytes:
    """Return the backlog at the end of a chunk that starts with an empty backlog."""
    scheduled_counts = _released_counts(weights, slots.start)
    for assignment in earliest_deadline_first(weights, slots):
        scheduled_counts[assignment.source_no] += 1
    return bytes(
        released - scheduled
        for released, scheduled in zip(
            _released_counts(weights, slots.stop), scheduled_counts, strict=True
        )
    )


def cumulative_backlogs(
    weights: Sequence[int], chunks: Iterable[range], local_backlogs: Iterable[bytes]
) -> list[bytes]:
    """Return the backlog before each chunk and after the last, given each chunk's `local_backlog`.

    Carried-over blocks can take any slot in a chunk, so blocks in its local backlog stay pending.
    Of its other blocks, carried over or newly released, those with the latest deadlines are
    deferred.
    """
    total_weight = sum(weights)
    backlogs = [bytes(len(weights))]
    for slots, local_flags in zip(chunks, local_backlogs, strict=True):
        start_counts, end_counts = _released_counts(
            weights, slots.start
        ), _released_counts(weights, slots.stop)
        candidates = (
            (
                local_flags[source_no],
                _deadline(end_counts[source_no] - 1, weight, total_weight),
                source_no,
            )
            for source_no, weight in enumerate(weights)
            if end_counts[source_no] > start_counts[source_no]
            or backlogs[-1][source_no]
        )
        pending_sources = {
            source_no
            for *_, source_no in heapq.nlargest(
                sum(end_counts) - slots.stop, candidates
            )
        }
        backlogs.append(
            bytes(source_no in pending_sources for source_no in range(len(weights)))
        )
    return backlogs


def _deadline(block: int, weight: int, total_weight: int) -> int:
    return -(-(block + 1) * total_weight // weight)


def _released_counts(weights: Sequence[int], slot: int) -> list[int]:
    """Return the number of blocks released before `slot` for each source."""
    total_weight = sum(weights)
    return [-(-slot * weight // total_weight) for weight in weights]


def _scheduled_counts(weights: Sequence[int], slot: int, backlog: bytes) -> list[int]:
    return [
        released - pending
        for released, pending in zip(
            _released_counts(weights, slot), backlog, strict=True
        )
    ]
