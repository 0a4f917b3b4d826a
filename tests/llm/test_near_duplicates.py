"""Test near-duplicate groups against brute force, HyperMinHash estimates, and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tabloom.llm import hyperminhash
from tabloom.llm.components import connected_components
from tabloom.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tabloom.operators import joins
from tabloom.sources.storage import work_tables
from tests.llm.texts import mutate_text, make_random_text


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = components(range(len(texts)), edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


def sketch_pairs(num_shared, num_unique, num_pairs):
    rng = np.random.default_rng(0)
    hashes = rng.integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    hash_sets = [*hashes[:, : num_shared + num_unique], *hashes[:, num_unique:]]
    sizes = np.full(2 * num_pairs, num_shared + num_unique)
    left, right = np.arange(2 * num_pairs).reshape(2, -1)
    return np.array(list(map(hyperminhash.sketch, hash_sets))), sizes, left, right


@pytest.mark.parametrize(("block", "rare"), [(128, 32), (4, 1), (4, 32), (4, 150)])
def test_groups_match_brute_force_regardless_of_bucket_splitting(corpus, block, rare):
    base = make_random_text("base", 120)
    chain = [make_random_text("chain", 100)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 2, f"step{step}"))
    variant = mutate_text(base, 5, "cousin")
    texts = [
        *(mutate_text(base, i % 7, i) for i in range(90)),
        *(mutate_text(variant, i % 3, f"c{i}") for i in range(30)),
        *chain,
        *(
            f"{make_random_text('shared', 40)} {make_random_text(i, 4 + i)}"
            for i in range(25)
        ),
        *(make_random_text(f"other{i}", 60) for i in range(30)),
        *("a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"),
        *("Two  WORDS", "two\twords", "É", "é", "", ""),
    ]
    random.Random(5).shuffle(texts)
    settings = NearDuplicateSettings(block_documents=block, rare_documents=rare)
    groups_df = near_duplicate_groups(corpus(texts), settings)
    assert sorted(groups_df.collect()) == brute_force_clusters(texts)


def test_handles_skewed_group_with_broadcast_disabled(corpus, configure, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    base = make_random_text("base", 150)
    texts = [
        make_random_text(n, 30) if n % 3 else mutate_text(base, n % 2, n)
        for n in range(4500)
    ]
    rows = near_duplicate_groups(corpus(texts)).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id % 3 else 0) for row in rows
    )


def test_handles_edge_case_rows_and_empty_tables(odd_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 2, 3, 4, 5, 6, None, None]
    )
    assert all(row.kept and row.component_id == row.doc_id for row in rows)
    shingle_counts = {row.doc_id: row.n_shingles for row in rows}
    assert [shingle_counts[doc_id] for doc_id in (1, 2, 3, 5, 6)] == [0, 0, 0, 66, 2]
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (odd_docs.columns, 8)
    assert near_duplicate_groups(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(("shared", "own"), [(6, 1), (120, 20), (3000, 500)])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(shared, own):
    sketches, sizes, left, right = sketch_pairs(shared, own, 2000)
    keys = hyperminhash.band_keys(sketches, 48, 5)
    assert (keys[left] == keys[right]).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(0.75, sketches, sizes, left, right).all()
    estimates, _ = hyperminhash.estimate_jaccard(sketches, sizes, left, right)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)


def test_jaccard_estimate_corrects_for_random_register_collisions():
    sketches, sizes, left, right = sketch_pairs(0, 2000, 4000)
    uncorrected = np.mean(sketches[left] == sketches[right])
    estimates, _ = hyperminhash.estimate_jaccard(sketches, sizes, left, right)
    assert abs(estimates.mean()) < uncorrected / 5
    assert not hyperminhash.may_reach_threshold(
        0.75, *sketch_pairs(200, 100, 500)
    ).any()


def test_connected_components_on_path_star_and_random_graphs(spark, table):
    rng = random.Random(2)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *((node, node + 1) for node in range(-5, 60)),
        *zip(shuffled, shuffled[1:]),
        *((299, node) for node in range(200, 300)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    with work_tables(spark, "components") as store:
        actual = connected_components(
            table("a bigint, b bigint", edges), store
        ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
