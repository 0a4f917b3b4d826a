"""Test source mixing: the fairness bound, the schedule against a simulation, and document filtering."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.errors import InputError
from tabloom.llm.mixing import MixSettings, filter_to_mixture, mix_sources
from tabloom.llm.pfair import (
    earliest_deadline_first,
    local_backlog,
    cumulative_backlogs,
)
from tests.llm.texts import make_random_text

WEIGHTS = {"books": 0.5, "code": 0.15, "web": 0.35}


@pytest.fixture(scope="module")
def sourced(table):
    sources = ["web"] * 200 + ["books"] * 70 + ["code"] * 30
    rows = [
        (doc_id, make_random_text(doc_id, doc_id % 45), source)
        for doc_id, source in enumerate(sources)
    ]
    return table("doc_id bigint, text string, source string", rows)


def simulate_mixing_order(weights, num_slots):
    shares = {source: Fraction(str(weight)) for source, weight in weights.items()}
    allocated, order = Counter(), []
    for slot in range(num_slots):
        released = [s for s in shares if math.floor(allocated[s] / shares[s]) <= slot]
        order.append(
            min(released, key=lambda s: (math.ceil((allocated[s] + 1) / shares[s]), s))
        )
        allocated[order[-1]] += 1
    return order


@settings(max_examples=200)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any))
def test_source_lag_is_always_below_one_block(weights):
    period, counts = sum(weights), Counter()
    for assignment in earliest_deadline_first(weights, range(2 * period)):
        counts[assignment.source_no] += 1
        assert assignment.release <= assignment.slot < assignment.deadline
        lags = (
            weight * (assignment.slot + 1) - counts[i] * period
            for i, weight in enumerate(weights)
        )
        assert all(abs(lag) < period for lag in lags)


@settings(max_examples=500)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2000), min_size=1, max_size=12).filter(
        any
    ),
    st.sets(st.integers(1, 400), min_size=1, max_size=40),
)
def test_segmented_schedule_matches_sequential_schedule(weights, ends):
    segments = [range(*bounds) for bounds in pairwise([0, *sorted(ends)])]
    backlogs = cumulative_backlogs(
        weights, segments, [local_backlog(weights, segment) for segment in segments]
    )
    schedules = (
        earliest_deadline_first(weights, *args) for args in zip(segments, backlogs)
    )
    expected = earliest_deadline_first(weights, range(max(ends)))
    assert [assignment for schedule in schedules for assignment in schedule] == list(
        expected
    )


def test_small_source_keeps_exact_share_in_long_mixture(table):
    sizes = {"books": 100_003, "notes": 1, "web": 299_993}
    rows = [
        (doc_id, "", source, size - 1)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    docs = table("doc_id bigint, text string, source string, tokens bigint", rows)
    mixture = mix_sources(docs, sizes, MixSettings(block_tokens=1), "tokens")
    order = mixture.select("slot", "source").toArrow().sort_by("slot").to_pandas()
    num_slots = sum(sizes.values())
    assert order.slot.tolist() == list(range(num_slots))
    for source, size in sizes.items():
        lags = (order.source == source).cumsum() * num_slots - (order.slot + 1) * size
        assert lags.abs().max() < num_slots


@pytest.mark.parametrize("stretch_slots", [37, 1000])
def test_mixture_matches_simulated_schedule_over_many_periods(sourced, stretch_slots):
    mix_settings = MixSettings(
        block_tokens=16, total_blocks=333, stretch_slots=stretch_slots
    )
    rows = mix_sources(sourced, WEIGHTS, mix_settings).collect()
    by_slot = {row.slot: row.source for row in rows}
    assert [by_slot[slot] for slot in range(len(by_slot))] == simulate_mixing_order(
        WEIGHTS, 333
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert {row.source: row.weight for row in rows} == WEIGHTS
    assert max(row.epoch for row in rows if row.source == "books") == 1

    tokens_per_slot = Counter()
    for row in sorted(rows, key=lambda row: row.block_offset):
        assert row.block_offset == tokens_per_slot[row.slot]
        tokens_per_slot[row.slot] += row.n_tokens
    assert sum(size != 16 for size in tokens_per_slot.values()) <= 2


def test_limiting_source_is_read_exactly_once_by_default(sourced):
    rows = mix_sources(sourced, WEIGHTS, MixSettings(block_tokens=16)).collect()
    token_positions = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        token_positions[row.doc_id].extend(
            range(row.first_token, row.first_token + row.n_tokens)
        )
    assert {row.epoch for row in rows} == {0}
    assert all(
        token_positions[doc_id] == list(range(doc_id % 45 + 1))
        for doc_id in range(270, 300)
    )


def test_smoothed_weights_downsample_only_largest_source(sourced):
    counts = Counter(
        row.source
        for row in filter_to_mixture(sourced, settings=MixSettings(16)).collect()
    )
    assert (counts["books"], counts["code"]) == (70, 30)
    assert 120 < counts["web"] < 165


def test_order_is_independent_of_partitioning(sourced, configure):
    expected = sorted(mix_sources(sourced, WEIGHTS, MixSettings(64)).collect())
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        sorted(mix_sources(sourced.repartition(5), WEIGHTS, MixSettings(64)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "weights", [{"web": 1, "absent": 1}, {"web": -1}, {"web": 0}, {"code": 1}]
)
def test_rejects_infeasible_weights(sourced, weights):
    with pytest.raises(InputError):
        mix_sources(sourced, weights, MixSettings(total_blocks=1000))


def test_handles_edge_case_rows_and_empty_tables(odd_docs):
    rows = mix_sources(odd_docs, weights=lambda blocks: blocks).collect()
    total_tokens = sum(len((row.text or "").split()) + 1 for row in odd_docs.collect())
    assert sum(row.n_tokens for row in rows) == total_tokens
    assert {row.source for row in rows} == {"", "books", "web"}
    assert filter_to_mixture(odd_docs).columns == odd_docs.columns
    assert mix_sources(odd_docs.limit(0)).collect() == []
    assert (
        mix_sources(odd_docs.limit(0), WEIGHTS, MixSettings(total_blocks=5)).collect()
        == []
    )
