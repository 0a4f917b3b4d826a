"""Test repeated passage detection against a brute-force index of every n-gram."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from tabloom.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from tests.llm.conftest import LONG_DOC_WORD_COUNT
from tests.llm.texts import mutate_text, make_random_text


def spans(text, word_indices):
    word_offsets = [word.span() for word in re.finditer(r"\S+", text)]
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(word_indices)), lambda x: x[1] - x[0])
    )
    return [(word_offsets[run[0][1]][0], word_offsets[run[-1][1]][1]) for run in runs]


def assert_equals_brute_force(rows, texts, ngram_size):
    tokens_by_doc = [text.encode().lower().split() for text in texts]
    ngrams_by_doc = [
        list(zip(*(tokens[i:] for i in range(ngram_size)))) for tokens in tokens_by_doc
    ]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, ngrams in enumerate(ngrams_by_doc):
        for ngram in ngrams:
            doc_ids_by_ngram[ngram].add(doc_id)
    for row, text, ngrams in zip(sorted(rows), texts, ngrams_by_doc, strict=True):
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams):
            if len(doc_ids_by_ngram[ngram]) > 1:
                repeated.update(range(start, start + ngram_size))
            if min(doc_ids_by_ngram[ngram]) < row.doc_id:
                removed.update(range(start, start + ngram_size))
        assert (row.repeated_words, row.removed_words) == (len(repeated), len(removed))
        assert row.repeated_spans == spans(text, repeated)
        assert row.removed_spans == spans(text, removed)
        assert row.has_repeat == bool(repeated)


@pytest.mark.parametrize("block", [256, 3])
def test_repeats_match_brute_force_regardless_of_frequency(corpus, block):
    rng = random.Random(4)
    passage = make_random_text("passage", 130).split()
    texts = [make_random_text(f"clean{i}", 90) for i in range(10)]
    for i in range(70):
        start = rng.randrange(40)
        excerpt = " ".join(passage[start : start + rng.choice([49, 50, 51, 60, 90])])
        texts.append(
            f"{make_random_text(i, i % 30)} {excerpt}\n{make_random_text(-i, i % 7)}"
        )
    texts += [mutate_text(make_random_text("base", 300), i % 5, i) for i in range(20)]
    texts += [
        "la " * 200,
        "LA " * 50,
        "la " * 49,
        "do re " * 80,
        make_random_text("own", 60) * 2,
    ]
    rng.shuffle(texts)
    rows = find_repeats(corpus(texts), RepeatSettings(block_documents=block)).collect()
    assert_equals_brute_force(rows, texts, 50)


def test_finds_non_adjacent_matches_with_small_vocabulary(corpus):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    rows = find_repeats(
        corpus(texts), RepeatSettings(14, 4, block_documents=20)
    ).collect()
    assert_equals_brute_force(rows, texts, 14)


def test_keeps_first_occurrence(corpus):
    passage = make_random_text("passage", 50)
    docs = corpus([f"één {passage} twee", f"drié {passage}\nvier", passage, None])
    texts = [row.text for row in sorted(remove_repeats(docs).collect())]
    assert texts == [f"één {passage} twee", "drié \nvier", "", None]


def test_handles_edge_case_rows_and_empty_tables(odd_docs):
    rows = find_repeats(odd_docs).collect()
    assert sorted(row.n_words for row in rows) == [
        0,
        0,
        0,
        0,
        6,
        70,
        70,
        LONG_DOC_WORD_COUNT,
    ]
    assert {tuple(map(str, row[2:])) for row in rows} == {
        ("False", "0", "0", "[]", "[]", "None")
    }
    assert remove_repeats(odd_docs.limit(0)).columns == odd_docs.columns
    assert find_repeats(odd_docs.limit(0)).collect() == []
