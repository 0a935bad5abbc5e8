"""Test SimHash, bit-sliced search and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyledger.llm import jobs, simhash
from skyledger.llm.bit_slices import find_hamming_pairs
from skyledger.llm.components import STAR_EDGE_SCHEMA, connected_components
from skyledger.storage import folders
from tests.llm import corpus
from tests.support import assert_same_rows, settings


def fingerprint(text):
    words = [word.encode().lower() for word in corpus.words(text)]
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(values, radius):
    components = {value: {value} for value in values}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and components[
            a
        ] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    components = group_by_hamming_distance([value for _, value in fingerprints], 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def make_clustered_fingerprints(seed, count, num_clusters):
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64)


def test_job_matches_brute_force(spark, data_dirs):
    rows = corpus.read_input_rows(data_dirs["medium"], "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force(rows)
    ]
    assert_same_rows(jobs.near_copies(spark, data_dirs["medium"]), expected)


def test_edge_case_rows(odd_docs):
    rows = simhash.find_near_duplicates(odd_docs).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ]
    assert_same_rows(unsigned_rows, brute_force(corpus.edge_case_rows()))


def test_drops_near_duplicates_and_preserves_schema(odd_docs):
    deduplicated_df = simhash.drop_near_copies(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected_ids = [1, 4, 7, 7, None, None, -(2**63), 2**63 - 1, 8, 9]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input(no_docs):
    assert simhash.drop_near_copies(no_docs).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 16])
def test_hamming_pairs_match_brute_force_within_each_group(radius):
    sizes = np.array([1, 2, 63, 64, 65, 200, 5])
    values = np.resize(make_clustered_fingerprints(radius, 190, 3), sizes.sum())
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    expected = np.argwhere(
        np.triu(within_radius & (group_ids[:, None] == group_ids), 1)
    ).tolist()
    actual = [
        list(pair)
        for batch in find_hamming_pairs(values, sizes, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == expected and expected


@pytest.mark.parametrize("total", [0, 10**7, 10**10, 10**12])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(total):
    masks = simhash.bucket_masks(total, 4)
    rng = random.Random(0)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)
    assert all(total >> (mask % 2**64).bit_count() <= 512 for mask in masks)


def test_tiling_skewed_buckets_preserves_components(spark):
    values = make_clustered_fingerprints(1, 400, 2).tolist()
    fingerprints_df = corpus.table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    roots = {
        value: min(component)
        for value, component in group_by_hamming_distance(values, 4).items()
    }
    actual = simhash.fingerprint_components(fingerprints_df, 4, part_size=8)
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_connected_components_merges_long_chains_across_tasks(spark, monkeypatch):
    nodes = random.Random(0).sample(range(-200, 200), 400)
    chains = [nodes[:300], nodes[300:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    monkeypatch.setattr(folders, "MIN_BYTES_PER_TASK", 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(corpus.table(spark, edges, STAR_EDGE_SCHEMA))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(actual, expected)
