"""Tests for chat formatting: placeholders, token counts and escaping. All turns are synthetic."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tabloom.errors import InputError
from tabloom.llm.chat import PARTS_SCHEMA, as_text_parts, format_conversations
from tabloom.llm.chat_template import (
    ChatSettings,
    ConversationFlattener,
    parse_turns,
    parse_parts,
    unescape,
)
from tabloom.llm.tokens import Vocabulary, token_count
from tests.llm.texts import make_random_text

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = ["<", "|", "\\", "\n", "%", "é", "im_end|>", "<|im_start|>"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark)


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"),
            st.lists(ADVERSARIAL_TEXT_STRATEGY),
        )
    )
)
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    flattener = ConversationFlattener(ChatSettings(), len)
    for role, texts in turns:
        flattener.add_turn(
            role, parse_parts({"kind": "text", "text": text} for text in texts)
        )
    assert parse_turns(flattener.text) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert flattener.text.count("<|") == 2 * len(turns)
    loss_text = "".join(
        unescape(flattener.text[start:end]) for start, end in flattener.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_ordered_placeholders_with_expanded_token_counts(
    table, vocabulary
):
    question = [
        {"kind": "text", "text": "Compare"},
        {"kind": "image", "uri": "a.png", "width": 56, "height": 29},
        {"kind": "image", "uri": "b.png", "width": 2688, "height": 112},
        None,
        {"kind": "audio", "uri": "c.wav", "seconds": 1.5},
    ]
    answer = [
        {"kind": "document", "uri": "d.pdf", "pages": 2},
        {"text": "See <|image_0|>"},
    ]
    turns = table(
        f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}",
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
    )
    (record,) = format_conversations(turns, vocabulary).collect()
    assert record.text == (
        "<|im_start|>user\nCompare<|image_0|><|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\n<|document_3|>See <\\|image_0|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    expected = [("a.png", 4), ("b.png", 96), ("c.wav", 38), ("d.pdf", 512)]
    assert [(att.uri, att.tokens) for att in record.attachments] == expected
    assert all(
        record.text.startswith(f"<|{att.kind}_", att.offset)
        for att in record.attachments
    )
    assert [record.text[start:end] for start, end in record.loss_spans] == [
        "See <\\|image_0|>"
    ]
    texts = ["user\n", "Compare", "assistant\n", "See <\\|image_0|>", "user\n"]
    assert record.n_tokens == sum(map(vocabulary.count, texts)) + 3 * 3 + 650


def test_splits_long_conversation_into_ordered_segments(table, vocabulary):
    rows = [(None, i // 2 * 1000, "user", f"{i:04}") for i in range(1000)]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(50)]
    turns = as_text_parts(table(TURNS_SCHEMA, rows[::-1]).repartition(4))
    records = format_conversations(
        turns, vocabulary, ChatSettings(record_turns=64)
    ).collect()
    segments = sorted(row[1:] for row in records if row.conv_id is None)
    assert [segment[:2] for segment in segments] == [(i, 16) for i in range(16)]
    assert parse_turns("".join(segment[3] for segment in segments)) == [
        row[2:] for row in rows[:1000]
    ]
    assert len(records) == 66


def test_handles_edge_case_rows(table, vocabulary):
    long_text = " " * 1_200_000 + make_random_text(1, 50_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", long_text)] * 2,
    ]
    turns = table(TURNS_SCHEMA, rows).withColumns(
        {"segment": lit("mine"), "parts": lit(1)}
    )
    (record,) = format_conversations(as_text_parts(turns), vocabulary).collect()
    assert parse_turns(record.text) == [
        ("", ""),
        *[("assistant", long_text)] * 2,
        ("user", "last"),
    ]
    assert (
        format_conversations(as_text_parts(turns.limit(0)), vocabulary).collect() == []
    )
    with pytest.raises(InputError, match="video"):
        parse_parts([{"kind": "video"}])


def test_token_counts_match_reference_tokenizer(corpus, vocabulary):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = ["", "It's  two spaces\n\nand 𝄞", make_random_text(1, 20_000)]
    counts = corpus([*texts, None]).select("doc_id", token_count(vocabulary)).collect()
    assert [count for _, count in sorted(counts)] == [
        *(len(reference.encode(t)) for t in texts),
        0,
    ]
