"""Test SimHash fingerprints and the Gray-order index against brute-force references."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from reelkeep.llm.kernels.gray_index import GrayIndex
from reelkeep.llm.queries import simhash_duplicates
from reelkeep.llm.simhash import (
    drop_near_duplicates,
    cluster_by_simhash,
    find_spanning_edges,
)
from reelkeep.llm.tables import Corpus
from tests import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    pairs = combinations_with_replacement(fingerprints, 2)
    clusters = brute_force.components(
        (a, b)
        for a, b in pairs
        if is_within_hamming_distance(fingerprints[a], fingerprints[b], 3)
    )
    return [(doc_id, fingerprints[doc_id], min(clusters[doc_id])) for doc_id, _ in rows]


def is_within_hamming_distance(a, b, max_distance):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def make_clustered_fingerprints(seed):
    """Generate random walks of 1-5 bit flips per step, plus a cluster varying only in low bits."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    return {*codes, *(codes[5] ^ rng.getrandbits(22) for _ in range(300))}


def test_gray_index_finds_each_close_pair_exactly_once():
    def gray_rank(code):
        return code and code ^ gray_rank(code >> 1)

    codes = sorted(make_clustered_fingerprints(1), key=gray_rank)
    root = np.array([0])
    batches = GrayIndex.build(np.array(codes, np.uint64), root).close_pairs(
        root, root, 4
    )
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    pairs = combinations(range(len(codes)), 2)
    assert actual == [
        (a, b) for a, b in pairs if is_within_hamming_distance(codes[a], codes[b], 4)
    ]


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 16), (3, 1000), (4, 50), (0, 50)]
)
def test_connected_components_across_shards_match_brute_force(
    spark, as_if_large, distance, shard_size
):
    codes = [code - 2 * (code & 2**63) for code in make_clustered_fingerprints(2)]
    fingerprints_df = make_df(spark, "fingerprint long", zip(codes))
    edges = collect_tuples(find_spanning_edges(fingerprints_df, distance, shard_size))
    close_pairs = [
        pair
        for pair in combinations(codes, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert brute_force.components(edges) == brute_force.components(close_pairs)


def test_clusters_and_deduplicates_edge_case_rows_and_near_duplicates(spark):
    base_text = generate_prose("story", 900)
    rows = [
        *make_edge_case_rows(),
        *((n, f"{base_text} {generate_prose(n, n % 5)}") for n in range(50, 5, -1)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    clusters_df = cluster_by_simhash(docs_df)
    expected = reference_duplicate_groups(rows)
    assert_same_rows(
        [
            (doc_id, code % 2**64, cluster_id)
            for doc_id, code, cluster_id in collect_tuples(clusters_df)
        ],
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for *_, cluster_id in expected} - {(None,)},
    )


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    rows = collect_tuples(Corpus(spark, sample_dir).documents.select("doc_id", "text"))
    expected = [
        (doc_id, f"{code:016x}", cluster_id)
        for doc_id, code, cluster_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(simhash_duplicates(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cluster_by_simhash(documents(spark, []))) == []
