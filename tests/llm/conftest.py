"""Shared document fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.texts import make_random_text

LONG_DOC_WORD_COUNT = 150_000
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "row it hits digest entry group shard slot score label key count offset d0 size".split()


@pytest.fixture(scope="session")
def corpus(
    table: Callable[..., DataFrame],
) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a document DataFrame from texts, using their indices as IDs."""
    return lambda texts: table("doc_id bigint, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def odd_docs(table: Callable[..., DataFrame]) -> DataFrame:
    """Return edge-case documents: nulls, empty and long texts, duplicates, conflicting columns."""
    duplicate_row = (5, make_random_text("repeated", 70), "en", "web", 1)
    long_text = "\n".join(
        make_random_text(i, 30) for i in range(LONG_DOC_WORD_COUNT // 30)
    )
    rows = [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n", "en", None, 3),
        (4, long_text, "en", "books", len(long_text)),
        duplicate_row,
        duplicate_row,
        (6, "another text under one id", "de", "web", 1),
        (6, "the text that sorts last 𝄞", "de", "web", 1),
        (None, make_random_text("repeated", 70), "en", "web", 1),
        (None, None, None, None, None),
    ]
    docs = table(
        "doc_id bigint, text string, lang string, source string, n_chars bigint", rows
    )
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )
