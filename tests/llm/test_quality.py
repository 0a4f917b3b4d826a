"""Test the quality classifier: held-out accuracy, co-training between views, and edge cases."""

import numpy as np
import pytest

from tabloom.llm.quality import CoTrainingSettings, fit_quality_model
from tests.llm.texts import make_random_text, words

DOCS_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABELS = "doc_id bigint, quality int"


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(seed, 60)
    if seed % 3 == 0:
        return "!! ".join(tokens).upper()
    return " | ".join(tokens) if seed % 3 == 1 else " ".join(sorted(tokens[:4] * 15))


def accuracy(rows, y_true, column="score"):
    return np.mean([(row[column] >= 0.5) == y_true[row.doc_id] for row in rows])


def test_classifies_held_out_documents_accurately(table):
    y_true = [int(doc_id % 5 > 0) for doc_id in range(600)]
    texts = [
        make_random_text(n, 30 + n % 90) if label else make_corrupted_text(n)
        for n, label in enumerate(y_true)
    ]
    docs = table(
        DOCS_SCHEMA, [(n, text, f"site{n % 7}", "en") for n, text in enumerate(texts)]
    )
    model = fit_quality_model(docs, table(LABELS, list(enumerate(y_true[:120]))))
    predictions = model.score(docs.filter("doc_id >= 120")).collect()
    for column in ("score", "content_score", "metadata_score"):
        assert accuracy(predictions, y_true, column) > 0.97
    assert np.mean([row.score for row in predictions]) == pytest.approx(0.8, abs=0.02)
    retained_ids = {
        row.doc_id for row in model.keep_good(docs.filter("doc_id >= 120")).collect()
    }
    assert retained_ids == {row.doc_id for row in predictions if row.kept}


def test_content_view_learns_unlabeled_spam_from_metadata_pseudo_labels(table):
    def make_text(doc_id):
        # Synthetic spam from one site: labeled and unlabeled pages use different spam phrases.
        spam_phrase = "cheap pills " if doc_id < 60 else "lucky bonus "
        return f"{make_random_text(doc_id, 30)} " + (
            spam_phrase if doc_id % 2 else "plain words "
        ) * 4 * (doc_id < 60 or doc_id % 2)

    y_true = [1 - doc_id % 2 for doc_id in range(400)]
    docs = table(
        DOCS_SCHEMA,
        [(n, make_text(n), "blog" if y_true[n] else "farm", "en") for n in range(400)],
    )
    labels = table(LABELS, list(enumerate(y_true[:60])))
    unlabeled_df = docs.filter("doc_id >= 60")
    baseline_model = fit_quality_model(docs, labels, CoTrainingSettings(rounds=0))
    cotrained_model = fit_quality_model(
        docs, labels, CoTrainingSettings(confidence=0.8)
    )
    assert baseline_model.pseudo_labels_used == 0 < cotrained_model.pseudo_labels_used
    assert (
        accuracy(baseline_model.score(unlabeled_df).collect(), y_true, "content_score")
        < 0.9
    )
    assert (
        accuracy(cotrained_model.score(unlabeled_df).collect(), y_true, "content_score")
        > 0.97
    )


@pytest.mark.parametrize(
    ("labels", "is_kept"),
    [
        ([], True),
        ([(5, 1), (4, None), (6, 0), (6, 1), (None, 0), (99, 0)], True),
        ([(5, 0)], False),
    ],
)
def test_handles_edge_case_rows_and_labels(odd_docs, table, labels, is_kept):
    model = fit_quality_model(odd_docs, table(LABELS, labels))
    rows = model.score(odd_docs).collect()
    has_words = [bool((row.text or "").strip()) for row in odd_docs.collect()]
    assert [row.kept for row in rows] == [
        is_kept and non_empty for non_empty in has_words
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert model.keep_good(odd_docs).columns == odd_docs.columns


def test_handles_empty_table_without_metadata(corpus, table):
    assert (
        fit_quality_model(corpus([]), table(LABELS, [(1, 1)]))
        .score(corpus([]))
        .collect()
        == []
    )
