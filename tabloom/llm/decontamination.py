"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: ASCII letters are lowercased, and
non-alphanumeric ASCII characters are treated as word separators. Each word n-gram of a benchmark
item is one pattern, so a single pass over a document matches the n-grams of all items. Matches are
then mapped back to offsets in the original text. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tabloom.errors import SizeLimitError
from tabloom.functions.columns import as_column
from tabloom.llm.documents import text_digest
from tabloom.llm.offsets import running_offsets
from tabloom.llm.run_filter import NgramFilter
from tabloom.llm.tasks import row_udf, utf8
from tabloom.llm.words import byte_spans, code_point_offsets, true_runs
from tabloom.operators.sizing import checkpoint_dataframe

_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_HITS_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)


@dataclass(frozen=True)
class BenchmarkSettings:
    """Settings for benchmark n-gram matching.

    N-grams of `window_words` words are taken from each of an item's `fields`, such as its question
    and answer.

    An automaton uses about 400 times the memory of its input text, so a benchmark larger than
    `automaton_bytes` is processed in chunks of that size, with the same result. The corpus is then
    read twice in total: chunks after the first only scan texts that pass an n-gram prefilter.
    """

    window_words: int = 10
    fields: Sequence[str] = ("text",)
    automaton_bytes: int = 2**20


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, settings: BenchmarkSettings = BenchmarkSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and ``item_ids`` for each row.

    A word counts as a hit if it is part of a matched n-gram. Fields shorter than `window_words` are
    matched in full, and fields with no words are skipped. Overlapping hits merge into one span.

    Texts are scanned in full; null and empty texts have no words. Duplicate rows and rows with a
    null id each produce a result. Item ids are deduplicated and sorted as strings, and a null
    ``item_id`` becomes ``""``. Either input may be empty. Other columns are ignored.
    """
    scanned_df = _with_hits(docs.select("doc_id", "text"), items, settings)
    n_hit_words = aggregate(
        "hits.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned_df.select(
        "row.doc_id",
        "hits.n_words",
        n_hit_words.alias("n_hit"),
        "hits.spans",
        "hits.item_ids",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: BenchmarkSettings = BenchmarkSettings()
) -> DataFrame:
    """Drop rows in which `find_benchmark_text` finds a match, preserving all columns."""
    return (
        _with_hits(docs, items, settings)
        .filter(size("hits.spans") == 0)
        .select("row.*")
    )


def _with_hits(
    docs: DataFrame, items: DataFrame, settings: BenchmarkSettings
) -> DataFrame:
    """Return each document as a ``row`` struct with its benchmark matches in ``hits``."""
    first_chunk, *other_chunks = _split_benchmark(items, settings)
    scanned_df = docs.select(
        struct("*").alias("row"), _scan_for_hits(first_chunk, settings).alias("hits")
    )
    if not other_chunks:
        return scanned_df

    candidates = _find_candidate_texts(docs, other_chunks, settings)
    other_hits = reduce(
        DataFrame.union,
        (_materialize_hits(candidates, chunk, settings) for chunk in other_chunks),
    )
    hits_by_digest = other_hits.groupBy("digest").agg(
        *(flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids"))
    )
    join_condition = text_digest(col("row.text")) == col("digest")
    joined_df = scanned_df.join(
        checkpoint_dataframe(hits_by_digest), join_condition, "left"
    )
    spans, item_ids = (
        sort_array(array_union(f"hits.{name}", coalesce(name, array())))
        for name in ("spans", "item_ids")
    )
    hits = struct(
        "hits.n_words", _merge_spans(spans).alias("spans"), item_ids.alias("item_ids")
    )
    return joined_df.select("row", hits.alias("hits"))


def _split_benchmark(items: DataFrame, settings: BenchmarkSettings) -> list[DataFrame]:
    """Split items into chunks of ``item_id`` and ``text``, each at most twice `automaton_bytes`."""
    texts = items.select(
        coalesce(as_column("item_id").cast("string"), lit("")).alias("item_id"),
        explode(array(*map(utf8, settings.fields))).alias("text"),
    ).withColumn("bytes", length("text") + length("item_id") + 1)
    total_bytes, max_bytes = texts.agg(F.sum("bytes"), F.max("bytes")).first()
    if (total_bytes or 0) <= settings.automaton_bytes:
        return [texts]
    if max_bytes > settings.automaton_bytes:
        raise SizeLimitError(
            f"One benchmark item has {max_bytes} bytes; raise automaton_bytes."
        )
    offsets_df = checkpoint_dataframe(
        running_offsets(
            texts.withColumn("all", lit(0)), "all", "bytes", xxhash64("text")
        )
    )
    chunk_id = floor(col("offset") / settings.automaton_bytes)
    return [
        offsets_df.filter(chunk_id == i)
        for i in range(math.ceil(total_bytes / settings.automaton_bytes))
    ]


def _find_candidate_texts(
    docs: DataFrame, chunks: list[DataFrame], settings: BenchmarkSettings
) -> DataFrame:
    """Checkpoint every ``text`` containing an n-gram from `chunks`. May include false positives."""
    ngram_filter = NgramFilter(
        settings.window_words, 2 * len(chunks) * settings.automaton_bytes
    )
    for chunk in chunks:
        for (text,) in chunk.select("text").collect():
            ngram_filter.add(bytes(text).translate(_NORMALISATION_TABLE))
    filter_bc = docs.sparkSession.sparkContext.broadcast(ngram_filter)
    is_candidate = row_udf(
        lambda text: filter_bc.value.passes(text.translate(_NORMALISATION_TABLE)),
        "boolean",
    )
    return checkpoint_dataframe(docs.select("text").filter(is_candidate(utf8())))


def _materialize_hits(
    docs: DataFrame, chunk: DataFrame, settings: BenchmarkSettings
) -> DataFrame:
    """Checkpoint a chunk's hits by ``digest``, so that tasks only need one automaton at a time."""
    scanned_df = docs.select(
        text_digest().alias("digest"), _scan_for_hits(chunk, settings).alias("hits")
    )
    matched_df = scanned_df.filter(size("hits.spans") > 0).select(
        "digest", "hits.spans", "hits.item_ids"
    )
    return checkpoint_dataframe(matched_df.distinct())


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        appended = array_append(acc, span)
        return when(span.first_word <= last.end_word, merged).otherwise(appended)

    return aggregate(spans, array().cast(_SPANS_SCHEMA), merge_span)


def _scan_for_hits(chunk: DataFrame, settings: BenchmarkSettings) -> Column:
    automaton = _build_automaton(
        chunk.select("item_id", "text").collect(), settings.window_words
    )
    automaton_bc = chunk.sparkSession.sparkContext.broadcast(automaton)
    scan_udf = row_udf(lambda text: _scan(automaton_bc.value, text), _HITS_SCHEMA)
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return scan_udf.asNondeterministic()(utf8())


def _build_automaton(
    items: Iterable[tuple[str, bytes]], ngram_size: int
) -> ahocorasick.Automaton:
    ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        words = bytes(text).translate(_NORMALISATION_TABLE).split()
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ids_by_pattern[_join_padded(words[start : start + ngram_size])].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _join_padded(words: Sequence[bytes]) -> str:
    """Join words with spaces and pad both ends, so that patterns only match whole words."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple], list[str]]:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    padded_text = _join_padded(words)
    is_hit = np.zeros(len(words), bool)
    item_id_sets = set()
    end_word = previous_end = 0
    for match_end, (ngram_size, item_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        end_word += padded_text.count(" ", previous_end, match_end)
        previous_end = match_end
        is_hit[end_word - ngram_size : end_word] = True
        item_id_sets.add(item_ids)
    if not item_id_sets:
        return len(words), [], []
    word_spans = true_runs(is_hit)
    offsets = code_point_offsets(text, byte_spans(normalised, word_spans))
    spans = np.hstack((word_spans, offsets)).tolist()
    return len(words), list(map(tuple, spans)), sorted(frozenset().union(*item_id_sets))
