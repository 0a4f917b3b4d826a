"""Token counting, using either a cheap word count or byte-pair encoding (BPE)."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_count

from tabloom.errors import InputError
from tabloom.functions.columns import ColumnLike
from tabloom.llm.documents import text_or_empty
from tabloom.llm.tasks import row_udf, utf8
from tabloom.sources.storage import Location

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging pairs.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder fails on very long unbroken input, so chunk it, at word boundaries where possible.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?=[ \n]))|.{1,20000}", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary, stored as the raw bytes of its rank file so that it can be broadcast."""

    rank_file: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` file, defaulting to `DEFAULT_RANK_FILE` in ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise InputError("Give the path of a vocabulary, or set TOKENIZER_DIR.")
            path = f"file:{Path(os.environ['TOKENIZER_DIR'], DEFAULT_RANK_FILE).absolute()}"
        return cls(Location(spark, path).read_bytes())

    def count(self, text: str) -> int:
        """Count the tokens in `text`, treating special tokens as ordinary text."""
        return sum(
            len(self._encoding.encode_ordinary(chunk))
            for chunk in _CHUNK_PATTERN.findall(text)
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.rank_file,)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def word_count(text: ColumnLike = "text") -> Column:
    """Return the number of whitespace-delimited words, or 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("bigint")


def token_count(vocabulary: Vocabulary, text: ColumnLike = "text") -> Column:
    """Return the number of BPE tokens, or 0 for null."""
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    count_udf = row_udf(
        lambda data: broadcast_vocab.value.count(data.decode(errors="replace")),
        "bigint",
    )
    return count_udf(utf8(text))
