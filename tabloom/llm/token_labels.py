"""Token-level labels inferred from document-level labels."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, log, zeroifnull

from tabloom.llm.tasks import Record, RowFunction, map_rows, utf8
from tabloom.llm.token_features import (
    ABSENT_FEATURE,
    FEATURES_PER_TOKEN,
    Tokens,
    token_batches,
)
from tabloom.operators.sizing import cached

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

CUES_PER_ROUND = 20_000
CUE_ROUNDS = 4
# Word occurrences are bursty, so further occurrences in the same text add no evidence.
MAX_USES_PER_TEXT = 5
# Minimum log-likelihood ratio for a cue, against a uniform distribution over all text.
MIN_EVIDENCE = 15.0


def infer_toxic_spans(examples: DataFrame) -> DataFrame:
    """Return ``text``, ``label`` and ``spans`` from stored rows with document-level toxicity labels.

    A cue is a token feature that occurs mostly in toxic texts, in several of them, and far more
    often than expected by chance. Each round considers only toxic texts with no known cue, which
    makes rarer cues detectable. Tokens with a cue are labelled only in toxic texts.
    """
    rows = examples.select(utf8().alias("text"), "label")
    cues = np.zeros(0, np.int64)

    def count_unmatched_text_features(label: int) -> DataFrame:
        texts = rows.where(col("label") == label)
        return sum_by_feature(
            texts, partial(_count_feature_occurrences, cues), "texts", "uses"
        )

    with cached(count_unmatched_text_features(0)) as clean_counts:
        for _ in range(CUE_ROUNDS):
            with cached(count_unmatched_text_features(1)) as toxic_counts:
                new_cues = _select_cues(toxic_counts, clean_counts)
            if not new_cues:
                break
            cues = np.append(cues, new_cues)
    return map_rows(
        rows, partial(_mark_cues, cues), f"text binary, label int, spans {SPANS_SCHEMA}"
    )


def sum_by_feature(rows: DataFrame, count_fn: RowFunction, *names: str) -> DataFrame:
    """Sum counts by feature. Per batch, `count_fn` yields features and one count array per name."""
    schema = ", ".join(f"{name} array<bigint>" for name in ("feature", *names))
    batch_counts = map_rows(rows, count_fn, schema, buffered=1)
    counts = batch_counts.select(inline(arrays_zip("feature", *names)))
    return counts.groupBy("feature").agg(*(F.sum(name).alias(name) for name in names))


def _select_cues(toxic_counts: DataFrame, clean_counts: DataFrame) -> list[int]:
    toxic_tokens, clean_tokens = (
        sum(
            row.uses for row in counts.where(col("feature") == ABSENT_FEATURE).collect()
        )
        for counts in (toxic_counts, clean_counts)
    )
    base_rate = (toxic_tokens + 1) / (toxic_tokens + clean_tokens + 2)
    joined = toxic_counts.where("texts > 1").join(
        clean_counts.select("feature", col("uses").alias("clean")), "feature", "left"
    )
    toxic_rate = col("uses") / (col("uses") + zeroifnull("clean"))
    log_likelihood_ratio = col("uses") * log(toxic_rate / base_rate) + zeroifnull(
        col("clean") * log((1 - toxic_rate) / (1 - base_rate))
    )
    cues = joined.where(
        (toxic_rate >= max(0.5, base_rate)) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    top_cues = cues.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        CUES_PER_ROUND
    )
    return [row.feature for row in top_cues.collect()]


def _has_cue(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    features = pd.Series(tokens.features[:, :FEATURES_PER_TOKEN].ravel())
    return (
        features.isin(cues)
        .to_numpy()
        .reshape(-1, FEATURES_PER_TOKEN)
        .any(axis=1)[tokens.types]
    )


def _count_feature_occurrences(
    cues: np.ndarray, rows: Iterator[Record]
) -> Iterator[tuple]:
    """Yield each feature's document frequency and capped term frequency in texts without a cue.

    The `ABSENT_FEATURE` entry holds the total token count of those texts.
    """
    for _, tokens in token_batches(rows):
        text_ids = tokens.text_numbers
        is_included = ~np.isin(text_ids, text_ids[_has_cue(tokens, cues)])
        feature_ids, features = pd.factorize(
            tokens.features[:, :FEATURES_PER_TOKEN].ravel()
        )
        token_feature_ids = feature_ids.reshape(-1, FEATURES_PER_TOKEN)[
            tokens.types[is_included]
        ]
        pairs, counts = np.unique(
            text_ids[is_included, None] * len(features) + token_feature_ids,
            return_counts=True,
        )
        doc_freq, term_freq = (
            np.bincount(
                pairs % len(features), np.minimum(counts, cap), len(features)
            ).astype(int)
            for cap in (1, MAX_USES_PER_TEXT)
        )
        doc_freq[features == ABSENT_FEATURE], term_freq[features == ABSENT_FEATURE] = (
            0,
            is_included.sum(),
        )
        yield features[term_freq > 0], doc_freq[term_freq > 0], term_freq[term_freq > 0]


def _mark_cues(cues: np.ndarray, rows: Iterator[Record]) -> Iterator[tuple]:
    for batch, tokens in token_batches(rows):
        cue_masks = tokens.by_text(_has_cue(tokens, cues))
        for row, spans, cue_mask in zip(
            batch, tokens.by_text(tokens.spans), cue_masks, strict=True
        ):
            toxic_spans = spans[cue_mask].tolist() if row["label"] else []
            yield row["text"], row["label"], list(map(tuple, toxic_spans))
