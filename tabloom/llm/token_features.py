"""Vectorised tokenization and feature hashing for batches of texts.

A token is a lowercased sequence of letters and digits. Its features are the whole token, its 3- to
8-character prefixes and its 4-character suffix. Two more represent it as left and right context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Row

from tabloom.llm.tasks import Record
from tabloom.llm.words import multipliers, true_runs

FEATURES_PER_TOKEN = 8
ABSENT_FEATURE = 0

_BATCH_BYTES = 2**19
_STEM_LENGTHS = np.arange(3, 9)
_SUFFIX_LENGTH = 4


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts, with the text boundaries in `borders`.

    Each token has a span in its text and a type id. Each type has a row in `features`; the last row
    is padding for positions beyond either end of a text.
    """

    borders: np.ndarray
    spans: np.ndarray
    types: np.ndarray
    features: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first token, skipping texts with no tokens."""
        return self.borders[:-1][np.diff(self.borders) > 0]

    @property
    def text_numbers(self) -> np.ndarray:
        """For each token, the index of its text in the batch."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a per-token array into one array per text."""
        return np.split(values, self.borders[1:-1])

    def roles(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (type ids, features) pairs for the tokens and their left and right neighbours."""
        left = np.roll(self.types, 1)
        right = np.roll(self.types, -1)
        left[self.starts] = right[self.starts - 1] = len(self.features) - 1
        columns = np.split(
            self.features, [FEATURES_PER_TOKEN, FEATURES_PER_TOKEN + 1], axis=1
        )
        return list(zip((self.types, left, right), columns, strict=True))


def token_batches(rows: Iterable[Record | Row]) -> Iterator[tuple[list, Tokens]]:
    """Yield size-bounded batches of rows, each with the tokens of their UTF-8 ``text``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["text"]) + 100
        if size >= _BATCH_BYTES:
            yield batch, tokenize([row["text"] for row in batch])
            batch, size = [], 0
    if batch:
        yield batch, tokenize([row["text"] for row in batch])


def tokenize(texts: Sequence[bytes]) -> Tokens:
    """Tokenize `texts` and compute the hashed features of each token type."""
    decoded = [text.decode(errors="replace") + " " for text in texts]
    chars = _case_fold_table().take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    )
    spans = true_runs(chars > 0)
    text_starts = np.cumsum([0, *map(len, decoded)])
    boundaries = spans[:, 0].searchsorted(text_starts)

    # Weight each character by its position in the token, so cumsum differences are prefix hashes.
    chars = chars[chars > 0]
    lengths = spans[:, 1] - spans[:, 0]
    token_starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(chars)) - np.repeat(token_starts, lengths)
    sums = np.append(
        np.uint64(0), np.cumsum(multipliers(256).take(positions & 255) * chars)
    )
    types, hashes = pd.factorize(sums[token_starts + lengths] - sums[token_starts])

    token_by_type = np.zeros(len(hashes), int)
    token_by_type[types] = np.arange(len(types))
    start = token_starts[token_by_type, None]
    length = lengths[token_by_type, None]
    prefixes = sums.take(start + _STEM_LENGTHS, mode="clip") - sums[start]
    suffix_chars = chars.take(
        start + length - 1 - np.arange(_SUFFIX_LENGTH), mode="clip"
    )
    suffixes = (suffix_chars @ multipliers(_SUFFIX_LENGTH))[:, None]
    prefix_salt, suffix_salt, left_salt, right_salt = multipliers(260)[-4:]
    token_features = (
        hashes,
        prefixes * prefix_salt * (length > _STEM_LENGTHS),
        suffixes * suffix_salt * (length > _SUFFIX_LENGTH),
    )
    features = np.column_stack(
        (*token_features, hashes * left_salt, hashes * right_salt)
    ).view(np.int64)
    spans = spans - np.repeat(text_starts[:-1], np.diff(boundaries))[:, None]
    return Tokens(
        boundaries, spans, types.astype(np.int32), np.pad(features, ((0, 1), (0, 0)))
    )


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase, or 0 if not alphanumeric."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    characters = code_points.view("U1")
    upper = np.flatnonzero(np.strings.isupper(characters))
    folded = code_points * np.strings.isalnum(characters)
    folded[upper] = [ord(chr(code_point).lower()[0]) for code_point in upper]
    return folded
