"""Test that fingerprint decoding recovers exactly the paragraphs that differ between two versions."""

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tabloom.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    from_fingerprint,
    decode_difference,
    subtract_sketches,
)
from tests.llm.conftest import LONG_DOC_WORD_COUNT
from tests.llm.texts import split_paragraphs, make_random_text


def text(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def digests(content):
    unsigned = (
        xxh64_intdigest(paragraph.encode(), 42)
        for paragraph in split_paragraphs(content or "")
    )
    return {(digest + 2**63) % 2**64 - 2**63 for digest in unsigned}


def test_diffs_match_set_differences_and_large_diffs_are_retried(table):
    cases = [
        (size, shift) for size in (1, 5, 20, 60, 700) for shift in (0, 1, 4, 9, 30, 700)
    ]
    rows = [
        (text(range(size)), text(range(shift, size + shift))) for size, shift in cases
    ]
    rows += [(None, ""), (None, "new"), ("a\r\n\n b\na", "b\na")]
    versions = table(
        "text string, later string, number int", [(*r, n) for n, r in enumerate(rows)]
    )
    results = compare_versions(versions, "later").orderBy("number").collect()
    for (before, after), (baseline, revised, _) in zip(rows, results, strict=True):
        old, new = digests(before), digests(after)
        assert (revised.removed, revised.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        jaccard = len(old & new) / len(old | new) if old | new else 1
        assert revised.likeness == pytest.approx(jaccard)
        assert (baseline.fingerprint == revised.fingerprint) == (old == new)
    attempts = dict(zip(cases, (row.later.attempts for row in results)))
    assert attempts[700, 1] == 1 and attempts[700, 700] >= 4


@pytest.mark.parametrize("stop", [". ", "?\t", "。"])
def test_edit_in_single_line_text_changes_only_nearby_chunks(table, stop):
    sentences = [make_random_text(i, 5 + i % 23) + " 𝄞 v1.2" for i in range(400)]
    before = stop.join(sentences)
    after = stop.join(
        [*sentences[:7], make_random_text("inserted", 12), *sentences[7:]]
    )
    versions = table("text string, later string", [(before, after)])
    revised = compare_versions(versions, "later").first().later
    assert set(revised.removed) == digests(before) - digests(after)
    assert set(revised.added) == digests(after) - digests(before)
    assert 0.8 < revised.likeness < 1
    assert (
        compare_versions(versions, "later", piece_chars=None).first().later.likeness
        == 0
    )


def test_long_line_without_sentence_boundary_is_one_paragraph(corpus):
    assert (
        fingerprint_documents(
            corpus([make_random_text("endless", LONG_DOC_WORD_COUNT)])
        )
        .first()
        .n_paragraphs
        == 1
    )


def test_small_diffs_are_decoded_from_stored_fingerprints_alone(corpus):
    texts = [text(range(300)), text(range(2, 301)), text(range(100, 400))]
    fingerprints_df = fingerprint_documents(corpus(texts))
    base_sketch = from_fingerprint(
        lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    )
    diff = decode_difference(
        subtract_sketches(base_sketch, from_fingerprint("fingerprint"))
    )
    unchanged, edited, rewritten = (
        row[1] for row in sorted(fingerprints_df.select("doc_id", diff).collect())
    )
    assert unchanged == (True, [], [])
    assert edited.complete and not rewritten.complete
    assert (set(edited.removed), set(edited.added)) == (
        digests(text([0, 1])),
        digests(text([300])),
    )


def test_handles_edge_case_rows_without_python_udf_or_shuffle(odd_docs, folder):
    rows = fingerprint_documents(odd_docs).collect()
    assert [row.n_paragraphs for row in rows] == [
        0,
        0,
        0,
        LONG_DOC_WORD_COUNT // 30,
        1,
        1,
        1,
        1,
        1,
        0,
    ]
    assert len({len(row.fingerprint) for row in rows}) == 1
    assert fingerprint_documents(odd_docs.limit(0)).collect() == []

    comparison_df = compare_versions((folder / "docs").write_table(odd_docs), "lang")
    assert comparison_df.columns == odd_docs.columns
    assert {(row.d0, row.lang.likeness) for row in comparison_df.collect()} == {
        ("mine", 0),
        ("mine", 1),
    }
    plan = comparison_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
