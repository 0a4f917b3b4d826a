"""Exact passage deduplication across documents, using a sparse suffix array.

A minimum-length passage contains several shorter word n-grams, and the one with the lowest hash is
its minimiser (anchor). The choice depends only on the words, so every occurrence of a passage
selects the same offset. Only suffixes that start at a minimiser are indexed, about one word in
eighteen, and only if that minimiser also occurs in another document.

These suffixes are sorted and compared with their neighbours, and matches are extended in both
directions. Each suffix stores the word hashes that its passages cover on either side, so matching
needs no text lookup. Longer repeats are the union of the passages they contain.

The suffixes of a very frequent anchor are salted into blocks. A passage with no earlier document in
its own block is resolved across blocks by its hash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tabloom.errors import InputError
from tabloom.llm.documents import deduplicate_by_id, keep_ids
from tabloom.llm.tasks import Record, map_buckets, map_rows, row_udf, utf8
from tabloom.llm.words import (
    byte_spans,
    code_point_offsets,
    multipliers,
    ngram_hashes,
    mix64,
    true_runs,
    word_hashes,
)
from tabloom.operators.sizing import checkpoint_dataframe
from tabloom.sources.storage import Store, work_tables

# Average number of suffixes sorted in each bucket.
_SUFFIXES_PER_BUCKET = 2000
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_ANCHORS_SCHEMA = "struct<n_words: bigint, anchors: array<bigint>>"
_SUFFIXES_SCHEMA = "doc_id bigint, positions array<int>, anchor bigint, blocks bigint, before binary, after binary"
# Bit n of a mask represents the passage that starts n words before the suffix.
_MATCHES_SCHEMA = (
    "doc_id bigint, positions array<int>, shared bigint, seen bigint, passage bigint"
)
_REMOVAL_SCHEMA = (
    "struct<repeated_words: bigint, removed_words: bigint, "
    f"repeated_spans: {_SPANS_SCHEMA}, removed_spans: {_SPANS_SCHEMA}, remaining_text: binary>"
)


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for matching passages of at least `min_words`, using n-grams of `anchor_words`.

    An anchor found in more than `block_documents` documents is split into blocks of about that size.
    """

    min_words: int = 50
    anchor_words: int = 16
    block_documents: int = 256

    def __post_init__(self) -> None:
        if self.anchor_words < 1 or not 0 < self.reach < 63:
            raise InputError(
                "An anchor must have a word, and 1 to 62 fewer than a passage."
            )

    @property
    def reach(self) -> int:
        """The number of words in a passage outside its minimiser."""
        return self.min_words - self.anchor_words


class _Minimisers(NamedTuple):
    """Each minimiser's hash, word position and the word range that its passages cover."""

    anchors: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each document's duplicated passages and the text that remains after deduplication.

    ``repeated_words`` and ``repeated_spans`` cover all passages that occur in another document.
    ``removed_words`` and ``removed_spans`` cover those that occur in a document with a smaller id.
    ``remaining_text`` excludes the removed spans, and is null if there are none. Words are split on
    ASCII whitespace, with A to Z lowercased. Repeats within a single document are ignored.

    Texts are not truncated; null and empty texts have no words. Rows are deduplicated by id,
    keeping the text that sorts last. Rows with a null id are returned but not compared. Empty input
    returns no rows; other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), utf8().alias("text"))
    )
    with work_tables(docs.sparkSession, "repeats") as store:
        anchors = row_udf(partial(_distinct_anchors, settings), _ANCHORS_SCHEMA)("text")
        doc_anchors = store(
            texts.select("doc_id", anchors.alias("it")).select("doc_id", "it.*")
        )
        shared_anchors = store(_shared_anchors(doc_anchors, settings, store))
        candidates = store(
            keep_ids(texts, store(shared_anchors.select("doc_id"))).join(
                shared_anchors, "doc_id"
            )
        )

        matches = _match_suffixes(candidates, settings, store)
        match_list = collect_list(struct("positions", "shared", "seen")).alias("marks")
        removal = row_udf(partial(_remove_matched_passages, settings), _REMOVAL_SCHEMA)(
            "text", "marks"
        )
        removals = candidates.join(
            matches.groupBy("doc_id").agg(match_list), "doc_id"
        ).select("doc_id", removal.alias("cut"))
        count_cols = ("repeated_words", "removed_words")
        span_cols = ("repeated_spans", "removed_spans")
        return checkpoint_dataframe(
            doc_anchors.join(removals, "doc_id", "left").select(
                "doc_id",
                "n_words",
                col("cut").isNotNull().alias("has_repeat"),
                *(coalesce(f"cut.{name}", lit(0)).alias(name) for name in count_cols),
                *(coalesce(f"cut.{name}", array()).alias(name) for name in span_cols),
                col("cut.remaining_text").cast("string").alias("remaining_text"),
            )
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return one row per document, with all columns and the text deduplicated by `find_repeats`."""
    changed = find_repeats(docs, settings).filter(col("removed_words") > 0)
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    row = col("row").withField("text", coalesce("remaining_text", "row.text"))
    return rows.join(changed, "doc_id", "left").select(row.alias("row")).select("row.*")


def _shared_anchors(
    doc_anchors: DataFrame, settings: RepeatSettings, store: Store
) -> DataFrame:
    """For each document, map the anchors it shares with other documents to their block counts."""
    docs_with_id = doc_anchors.filter(col("doc_id").isNotNull())
    occurrences = docs_with_id.select("doc_id", explode("anchors").alias("anchor"))
    shared = store(occurrences.groupBy("anchor").count().filter("count > 1"))
    num_blocks = ceil(col("count") / settings.block_documents)
    blocks_by_anchor = map_from_entries(collect_list(struct("anchor", num_blocks)))
    return (
        occurrences.join(shared, "anchor")
        .groupBy("doc_id")
        .agg(blocks_by_anchor.alias("wanted"))
    )


def _match_suffixes(
    suspects: DataFrame, settings: RepeatSettings, store: Store
) -> DataFrame:
    """Return the matching suffixes of the candidate documents, with passage bitmasks.

    ``shared`` flags passages found in another document, and ``seen`` those in one with a smaller id.
    """
    (total,) = suspects.agg(F.sum(size("wanted"))).first()
    num_buckets = math.ceil((total or 1) / _SUFFIXES_PER_BUCKET)
    suffixes = map_rows(
        suspects, partial(_extract_suffixes, settings), _SUFFIXES_SCHEMA
    )
    block = pmod(xxhash64("doc_id"), col("blocks"))
    bucket = pmod(xxhash64("anchor", block), lit(num_buckets))
    matches = store(
        map_buckets(
            suffixes, bucket, partial(_compare_suffixes, settings), _MATCHES_SCHEMA
        )
    )

    # Each block emits a passage for only one document, so the window partitions stay small.
    passage_window = Window.partitionBy("passage")
    min_id = F.min("doc_id").over(passage_window)
    max_id = F.max("doc_id").over(passage_window)
    cross_block = matches.filter(col("passage").isNotNull()).withColumns(
        {
            "shared": when(min_id < max_id, col("shared")).otherwise(0),
            "seen": when(min_id < col("doc_id"), col("shared")).otherwise(0),
        }
    )
    return matches.filter(col("passage").isNull()).union(
        cross_block.filter(col("shared") != 0)
    )


def _compute_minimisers(settings: RepeatSettings, words: np.ndarray) -> _Minimisers:
    """Compute minimisers for a text of at least `min_words`. Ties go to the leftmost n-gram."""
    ngrams = ngram_hashes(words, settings.anchor_words)
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    window_size = 1
    while window_size <= settings.reach:
        shift = min(window_size, settings.reach + 1 - window_size)
        minima = np.minimum(minima[:-shift], minima[shift:])
        window_size = window_size + shift
    positions, starts, passage_counts = np.unique(
        minima.astype(np.uint32), return_index=True, return_counts=True
    )
    ends = starts + passage_counts - 1 + settings.min_words
    return _Minimisers(ngrams[positions].view(np.int64), positions, starts, ends)


def _distinct_anchors(settings: RepeatSettings, text: bytes) -> tuple[int, list[int]]:
    words = word_hashes(text)
    if len(words) < settings.min_words:
        return len(words), []
    return len(words), list(set(_compute_minimisers(settings, words).anchors.tolist()))


def _extract_suffixes(
    settings: RepeatSettings, suspects: Iterator[Record]
) -> Iterator[tuple]:
    """Yield the suffixes that start at shared anchors.

    Identical suffixes within a document, as in periodic text, are merged into one row.
    """
    for row in suspects:
        words = word_hashes(row["text"])
        blocks_by_anchor = dict(row["wanted"])
        hashes32 = words.astype(np.uint32)
        suffix_positions, minimisers = defaultdict(list), _compute_minimisers(
            settings, words
        )
        for anchor, pos, start, end in zip(*(field.tolist() for field in minimisers)):
            if anchor in blocks_by_anchor:
                before = hashes32[start:pos][::-1]
                after = hashes32[pos + settings.anchor_words : end]
                suffix_positions[anchor, before.tobytes(), after.tobytes()].append(pos)
        for (anchor, before, after), positions in suffix_positions.items():
            yield row["doc_id"], positions, anchor, blocks_by_anchor[
                anchor
            ], before, after


class _SortedSuffixes:
    """Suffixes sorted by anchor, then by the context words on one side of it, nearest first."""

    def __init__(
        self, anchors: np.ndarray, contexts: pa.ChunkedArray, reach: int
    ) -> None:
        raw = contexts.to_numpy()
        padded = raw.astype(f"S{4 * reach}")
        self.lengths = np.fromiter(map(len, raw), int) // 4
        self.words = padded.view(np.uint32).reshape(-1, reach)
        order = np.lexsort((padded, anchors))
        self._ranks = np.argsort(order)
        is_equal = self.words[order[1:]] == self.words[order[:-1]]
        lcp_lengths = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        self._common = np.append(
            -1, np.where(np.diff(anchors[order]) == 0, lcp_lengths, -1)
        )

    def classes(self, depth: int) -> np.ndarray:
        """Return each suffix's equivalence class id, by anchor and first `depth` context words."""
        return np.cumsum(self._common < depth)[self._ranks]


def _compare_suffixes(settings: RepeatSettings, suffixes: pa.Table) -> pa.Table:
    """Extend anchor matches, trying every split of `reach` words into left and right context."""
    ids, anchors, num_blocks = (
        suffixes[name].to_numpy() for name in ("doc_id", "anchor", "blocks")
    )
    left = _SortedSuffixes(anchors, suffixes["before"], settings.reach)
    right = _SortedSuffixes(anchors, suffixes["after"], settings.reach)
    shared, seen = np.zeros((2, len(ids)), np.int64)
    unresolved = []
    for left_len in range(settings.reach + 1):
        right_len = settings.reach - left_len
        rows = np.flatnonzero((left.lengths >= left_len) & (right.lengths >= right_len))
        passages = (left.classes(left_len) * (len(ids) + 1) + right.classes(right_len))[
            rows
        ]
        min_ids, max_ids = _id_range(ids[rows], passages)
        shared[rows[min_ids < max_ids]] |= 1 << left_len
        seen[rows[min_ids < ids[rows]]] |= 1 << left_len

        rows = rows[(min_ids == ids[rows]) & (num_blocks[rows] > 1)]
        anchor = anchors[rows, None].view(np.uint64)
        words = np.hstack(
            (left.words[rows, :left_len], anchor, right.words[rows, :right_len])
        )
        hashes = (mix64(words) @ multipliers(settings.reach + 1)).view(np.int64)
        unresolved.append(
            _build_match_table(suffixes, rows, 1 << left_len, 0, pa.array(hashes))
        )
    rows = np.flatnonzero(shared)
    resolved = _build_match_table(
        suffixes, rows, shared[rows], seen[rows], pa.nulls(len(rows), pa.int64())
    )
    return pa.concat_tables([resolved, *unresolved]).combine_chunks()


def _id_range(ids: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum id in each entry's class."""
    _, first_indices, inverse = np.unique(
        classes, return_index=True, return_inverse=True
    )
    min_ids = ids[first_indices]
    max_ids = ids[first_indices]
    np.minimum.at(min_ids, inverse, ids)
    np.maximum.at(max_ids, inverse, ids)
    return min_ids[inverse], max_ids[inverse]


def _build_match_table(
    suffixes: pa.Table,
    rows: np.ndarray,
    shared: np.ndarray | int,
    seen: np.ndarray | int,
    passages: pa.Array,
) -> pa.Table:
    return pa.table(
        {
            "doc_id": suffixes["doc_id"].take(rows),
            "positions": suffixes["positions"].take(rows),
            "shared": np.full(len(rows), shared, np.int64),
            "seen": np.full(len(rows), seen, np.int64),
            "passage": passages,
        }
    )


def _remove_matched_passages(
    settings: RepeatSettings, text: bytes, marks: list[Record]
) -> tuple:
    """Compute word counts, spans and the remaining text from a document's matched passages."""
    repeated, removed = (
        _covered_word_spans(settings, marks, field) for field in ("shared", "seen")
    )
    byte_offsets = byte_spans(text, np.vstack((repeated, removed)))
    spans = list(map(tuple, code_point_offsets(text, byte_offsets).tolist()))
    boundaries = [0, *byte_offsets[len(repeated) :].ravel(), len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        int(np.diff(repeated).sum()),
        int(np.diff(removed).sum()),
        spans[: len(repeated)],
        spans[len(repeated) :],
        remaining if len(removed) else None,
    )


def _covered_word_spans(
    settings: RepeatSettings, marks: list[Record], mask_field: str
) -> np.ndarray:
    """Return the word spans covered by the flagged passages. A suffix's passages always overlap."""
    is_covered = np.zeros(
        max(max(match["positions"]) for match in marks) + settings.min_words, bool
    )
    for match in marks:
        if bits := match[mask_field]:
            max_left = bits.bit_length() - 1
            min_left = (bits & -bits).bit_length() - 1
            for position in match["positions"]:
                is_covered[
                    position - max_left : position - min_left + settings.min_words
                ] = True
    return true_runs(is_covered)
