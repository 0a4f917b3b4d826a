"""Test sharding: the packing heuristic, load balance, group co-location and contiguous slots."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabloom.errors import InputError
from tabloom.llm.sharding import ShardSettings, pack_into_shards, write_shards
from tests.llm.texts import make_random_text


def make_variable_length_texts(count):
    rng = random.Random(1)
    sizes = (int(rng.lognormvariate(3, 1)) + 1 for _ in range(count))
    return [
        make_random_text(seed, size) + "z" * rng.randrange(60)
        for seed, size in enumerate(sizes)
    ]


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_single_lane_matches_sequential_dot_product_heuristic(corpus):
    texts = make_variable_length_texts(120)
    texts += texts[:15]
    settings = ShardSettings(shards=5)
    text_counts = Counter(texts)
    loads = {
        t: n * np.array([len(t.encode()) + 1, len(t.split()), 1])
        for t, n in text_counts.items()
    }
    totals = sum(loads.values())
    weights = np.array(settings.emphasis)
    residual, expected = np.full((5, 3), 1 / 5), {}

    def descending_load_key(text):
        return -loads[text] @ (weights / totals), hashlib.sha256(text.encode()).digest()

    for text in sorted(loads, key=descending_load_key):
        expected[text] = np.argmax(residual @ (weights * (loads[text] / totals)))
        residual[expected[text]] -= loads[text] / totals

    rows = pack_into_shards(corpus(texts), settings).collect()
    assert {(row.text, row.shard) for row in rows} == set(expected.items())
    assert_contiguous_slots(rows)


def test_parallel_packing_balances_bytes_tokens_and_rows(corpus):
    settings = ShardSettings(shards=4, lane_groups=200)
    rows = pack_into_shards(
        corpus(make_variable_length_texts(3000)), settings
    ).collect()
    loads = np.zeros((4, 3))
    for row in rows:
        loads[row.shard] += len(row.text.encode()) + 1, len(row.text.split()), 1
    assert np.abs(loads / loads.mean(axis=0) - 1).max() < 0.02
    assert_contiguous_slots(rows)


def test_skewed_group_fills_one_shard_and_files_are_sorted_by_slot(corpus, folder):
    hot_text = make_random_text("hot", 40)
    sharded_df = pack_into_shards(
        corpus([hot_text] * 300 + make_variable_length_texts(600)),
        ShardSettings(shards=6),
    )
    write_shards(sharded_df, folder / "shards")
    output_pdf = pq.read_table((folder / "shards").path).to_pandas()
    (hot_shard,) = set(output_pdf[output_pdf.text == hot_text].shard)
    sizes = output_pdf.shard.value_counts()
    assert sizes[hot_shard] == 300
    assert sizes.drop(hot_shard).between(114, 126).all()
    for _, rows in output_pdf.groupby("shard", observed=True):
        assert list(rows.slot) == list(range(len(rows)))


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_numbered_with_range_partitioned_windows(
    table, doc_id
):
    rows = [
        *enumerate(make_variable_length_texts(400)),
        *[(doc_id, make_random_text("hot", 10))] * 200,
    ]
    docs = table(
        "doc_id bigint, text string, line int",
        [(*row, n) for n, row in enumerate(rows)],
    )
    sharded_df = pack_into_shards(docs, ShardSettings(shards=2))
    sharded_rows = sharded_df.collect()
    assert_contiguous_slots(sharded_rows)
    assert sorted(row.line for row in sharded_rows) == list(range(600))
    plan = sharded_df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and all("_range" in line for line in windows)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(odd_docs):
    sharded_df = pack_into_shards(odd_docs, ShardSettings(shards=3))
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert Counter(row[:-2] for row in rows) == Counter(
        odd_docs.drop("shard", "slot").collect()
    )
    assert len({row.shard for row in rows if not row.text}) == 1
    assert pack_into_shards(odd_docs.limit(0)).collect() == []


def test_rejects_zero_shards():
    with pytest.raises(InputError):
        ShardSettings(shards=0)
