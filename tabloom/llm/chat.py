"""Format conversations with typed content parts as training records."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, count, expr, lit, struct

from tabloom.llm.chat_template import ChatSettings, ConversationFlattener, parse_parts
from tabloom.llm.documents import text_or_empty
from tabloom.llm.tasks import Record, map_groups
from tabloom.llm.tokens import Vocabulary
from tabloom.operators.ranking import rank_within_groups
from tabloom.sources.storage import get_scratch_location

PARTS_SCHEMA = (
    "array<struct<kind: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)
_RECORD_SCHEMA = (
    "conv_id bigint, segment bigint, n_segments bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<kind: string, uri: string, offset: bigint, tokens: bigint>>, "
    "n_tokens bigint"
)
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "parts"]


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` to a single-element ``parts`` array."""
    part = struct(lit("text").alias("kind"), text_or_empty().alias("text"))
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Flatten conversation turns into training records.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``parts`` (see `PARTS_SCHEMA`). Each record
    has the formatted ``text``, its ``loss_spans``, its ``attachments`` in placeholder order, and
    ``n_tokens`` with every placeholder expanded. A conversation with more than `record_turns` turns
    is split into ``n_segments`` records, which are formatted in separate tasks.

    Null roles, texts and part lists are treated as empty, and texts are never truncated. Null turn
    numbers sort last, and ties are broken by role and content. Duplicate rows produce duplicate
    turns. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows; other
    columns are ignored. An unknown part kind raises an error.
    """
    keyed_df = turns.select(
        struct(col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        "parts",
    )
    flatten = partial(
        _flatten_turns, settings, turns.sparkSession.sparkContext.broadcast(vocabulary)
    )
    segmented_df = _with_segments(keyed_df, settings.record_turns)
    return map_groups(
        segmented_df,
        ["conversation", "segment"],
        flatten,
        _RECORD_SCHEMA,
        _TURN_SORT_COLUMNS,
    )


def _with_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only conversations over `max_turns` are ranked."""
    n_segments = ceil(count("*") / max_turns).alias("n_segments")
    long_chats = df.groupBy("conversation").agg(n_segments).filter("n_segments > 1")
    long_chats = get_scratch_location(df.sparkSession, "long-chats").write_table(
        long_chats
    )
    single_segment = {"n_segments": lit(1), "segment": lit(0)}
    if long_chats.isEmpty():
        return df.withColumns(single_segment)
    ranked_df = rank_within_groups(
        df.join(long_chats, "conversation"), "conversation", _TURN_SORT_COLUMNS
    )
    split_df = ranked_df.withColumn(
        "segment", expr(f"(place - 1) div {max_turns}")
    ).drop("place")
    return (
        df.join(long_chats, "conversation", "left_anti")
        .withColumns(single_segment)
        .unionByName(split_df)
    )


def _flatten_turns(
    settings: ChatSettings, vocabulary: Broadcast[Vocabulary], turns: Iterator[Record]
) -> Iterator[tuple]:
    record = ConversationFlattener(settings, vocabulary.value.count)
    for turn in turns:
        record.add_turn(turn["role"], parse_parts(turn["parts"]))
    metadata = turn["conversation"]["id"], turn["segment"], turn["n_segments"]
    yield *metadata, record.turns, record.text, record.loss_spans, record.attachments, record.tokens
