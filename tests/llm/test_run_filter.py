"""Test that the n-gram filter has no false negatives and few false positives."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.run_filter import NgramFilter
from tests.llm.texts import make_random_text

WORD_LIST_STRATEGY = st.lists(st.sampled_from(["a", "b", "né"]), max_size=8)


@settings(max_examples=300)
@given(
    st.lists(WORD_LIST_STRATEGY, max_size=4),
    WORD_LIST_STRATEGY,
    st.sampled_from([1, 2**16]),
)
def test_large_filter_is_exact_and_saturated_filter_has_no_false_negatives(
    items, words, size
):
    ngram_filter = NgramFilter(3, size)
    for item in items:
        ngram_filter.add(" ".join(item).encode())
    ngrams = [
        item[i : i + 3] for item in items if item for i in range(max(len(item) - 2, 1))
    ]
    has_match = any(
        words[i : i + len(ngram)] == ngram
        for ngram in ngrams
        for i in range(len(words))
    )
    if has_match or size > 1:
        assert ngram_filter.passes(" ".join(words).encode()) == has_match


def test_false_positive_rate_is_low_at_two_bytes_per_text_byte():
    items = [make_random_text(f"item {i}", 40).encode() for i in range(500)]
    ngram_filter = NgramFilter(10, 2 * sum(map(len, items)))
    for item in items:
        ngram_filter.add(item)
    assert all(map(ngram_filter.passes, items))
    assert (
        sum(
            ngram_filter.passes(make_random_text(seed, 500).encode())
            for seed in range(300)
        )
        <= 3
    )
