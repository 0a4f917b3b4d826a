"""Test the CRF against brute-force enumeration, and the toxicity tagger on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from tabloom.llm import crf
from tabloom.llm.token_labels import SPANS_SCHEMA
from tabloom.llm.toxicity import ToxicitySettings, fit_span_tagger, fit_toxicity_model
from tests.llm.texts import make_random_text, words

LABELS = "doc_id bigint, toxic int"
# Insults made up for the test.
INSULTS = ["grobnik", "Snarfle", "blurtwit", "blurtface"]


def enumerate_paths(emissions, transitions):
    paths = np.array(list(product([0, 1], repeat=len(emissions))))
    counts = np.array([crf.transition_counts(path, np.array([0])) for path in paths])
    weights = np.exp(paths @ emissions + (counts * transitions).sum(axis=(1, 2)))
    probabilities = weights / weights.sum()
    return (
        probabilities @ paths,
        np.tensordot(probabilities, counts, 1),
        np.log(weights.sum()),
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 2], [8, 8]])
def test_forward_backward_matches_sum_over_all_paths(lengths):
    rng = np.random.default_rng(len(lengths))
    emissions = [rng.normal(size=n) * 3 for n in lengths]
    transitions = rng.normal(size=(2, 2))
    marginals, counts, log_partitions = zip(
        *(enumerate_paths(scores, transitions) for scores in emissions)
    )
    actual = crf.forward_backward(
        np.concatenate(emissions), transitions, np.cumsum([0, *lengths[:-1]])
    )
    assert actual.inside == pytest.approx(np.concatenate(marginals))
    assert actual.transitions == pytest.approx(sum(counts))
    assert actual.log_partition == pytest.approx(sum(log_partitions))


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    emissions = np.tile([900.0, -900.0, -900.0], 200_000)
    marginals = crf.forward_backward(
        emissions, np.array([[0, -9.0], [2, 5]]), np.array([0])
    ).inside
    assert np.allclose(marginals, emissions > 0)


def test_learns_toxic_spans_from_document_labels(corpus, table):
    rng, texts = random.Random(8), []
    for doc_id in range(500):
        tokens = words(doc_id, 20 + doc_id % 100)
        for _ in range(0 if doc_id % 6 else 2):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        texts.append(" ".join(tokens))
    labels = table(LABELS, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(350)])
    model = fit_toxicity_model(corpus(texts), labels)
    for row in model.score(corpus(texts).filter("doc_id >= 350")).collect():
        text = texts[row.doc_id]
        tagged_words = " ".join(text[start:end] for start, end in row.spans).split()
        assert tagged_words == [word for word in text.split() if word in INSULTS]
        assert (row.score >= 0.5) == (row.doc_id % 6 == 0)

    long_text = make_random_text("long", 100_000)
    clean, toxic_suffix = sorted(
        model.score(corpus([long_text, long_text + " grobnik," * 20])).collect()
    )
    assert clean.score < 0.5 <= toxic_suffix.score


def test_learns_context_dependent_toxicity_from_annotated_spans(corpus, table):
    rows = []
    for i in range(200):
        start = len(prefix := make_random_text(i, 6) + " ")
        phrase, spans = (
            ("you turnip", [(start, start + 10)]) if i % 2 else ("a turnip", None)
        )
        rows.append((f"{prefix}{phrase} {make_random_text(-i, 6)} you know", spans))
    model = fit_span_tagger(table(f"text string, spans {SPANS_SCHEMA}", rows))
    toxic, clean = sorted(
        model.score(corpus(["né, You turnip!", "you know a turnip"])).collect()
    )
    assert (toxic.spans, clean.spans) == ([(4, 14)], [])
    assert clean.score < 0.5 < toxic.score


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 0), (5, 0), (6, None), (None, 1), (3, 0)]]
)
def test_handles_edge_case_rows_and_labels(odd_docs, table, labels):
    model = fit_toxicity_model(
        odd_docs, table(LABELS, labels), ToxicitySettings(passes=3)
    )
    rows = model.score(odd_docs).collect()
    assert [row.doc_id for row in rows] == [row.doc_id for row in odd_docs.collect()]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert all(0 <= row.score < 0.5 and not row.spans for row in rows)
    assert model.score(odd_docs.limit(0)).collect() == []
