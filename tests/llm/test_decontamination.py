"""Test decontamination against a brute-force search, including offsets into the original text."""

import random
import re

import pytest

from tabloom.llm.decontamination import (
    BenchmarkSettings,
    drop_contaminated,
    find_benchmark_text,
)
from tests.llm.conftest import LONG_DOC_WORD_COUNT
from tests.llm.texts import make_random_text, words

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def brute_force_contamination(text, items):
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_tokens = tokenize(item)
        width = min(len(item_tokens), 10)
        ngrams = [
            item_tokens[i : i + width]
            for i in range(len(item_tokens) - width + 1)
            if width
        ]
        for i in range(len(doc_tokens)):
            if doc_tokens[i : i + width] in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(str(item_id))
    return len(doc_tokens), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("automaton_bytes", [2**20, 300])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    corpus, table, automaton_bytes
):
    items = [
        (i, make_random_text(f"item{i}", size))
        for i, size in enumerate([25, 10, 9, 2, 30])
    ]
    items += [
        (10, items[0][1].upper()),
        (11, "?!"),
        (12, None),
        items[1],
        (13, items[4][1][60:]),
    ]
    rng, texts = random.Random(3), []
    for doc_id in range(80):
        tokens = words(doc_id, 20)
        for _ in range(doc_id % 4):
            item_tokens = rng.choice(items[:5])[1].split()
            start = rng.choice([0, 0, 3, 12])
            tokens[10:10] = item_tokens[start : start + rng.choice([9, 10, 14, 30])]
        texts.append(
            "".join(
                token + rng.choice([" ", ", ", "\n", " - ", "_"]) for token in tokens
            )
        )

    settings = BenchmarkSettings(automaton_bytes=automaton_bytes)
    rows = sorted(
        find_benchmark_text(
            corpus(texts), table(ITEMS_SCHEMA, items), settings
        ).collect()
    )
    assert 20 < sum(row.n_hit > 0 for row in rows) < 70
    for text, row in zip(texts, rows, strict=True):
        hit_positions = [
            i for span in row.spans for i in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            text, items
        )
        assert row.n_hit == len(hit_positions)
        word_offsets = [word.span() for word in WORD_PATTERN.finditer(text)]
        for first_word, end_word, start, end in row.spans:
            assert (start, end) == (
                word_offsets[first_word][0],
                word_offsets[end_word - 1][1],
            )


def test_questions_and_answers_match_as_whole_words_only(corpus, table):
    items = table(
        "item_id string, question string, answer string",
        [(None, "Why?", "Forty-two É")],
    )
    docs = corpus(["WHY not", "anywhy whys", "forty two É", "forty two é"])
    clean_df = drop_contaminated(
        docs, items, BenchmarkSettings(fields=["question", "answer"])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 3]


def test_handles_edge_case_rows_and_empty_tables(odd_docs, table):
    last_line = make_random_text(LONG_DOC_WORD_COUNT // 30 - 1, 30)
    items = table(ITEMS_SCHEMA, [(1, make_random_text("repeated", 12)), (2, last_line)])
    rows = find_benchmark_text(odd_docs, items).collect()
    assert [row.n_hit for row in rows] == [0, 0, 0, 30, 12, 12, 0, 0, 12, 0]
    assert [row.n_words for row in rows[:4]] == [0, 0, 0, LONG_DOC_WORD_COUNT]
    assert drop_contaminated(odd_docs, items.limit(0)).collect() == odd_docs.collect()
    assert find_benchmark_text(odd_docs.limit(0), items).collect() == []
