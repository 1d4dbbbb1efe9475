"""Tests that the overlap join shuffles candidates once and is exact at any frequency threshold."""

import random
from collections import defaultdict

import pytest

from reelkeep.operators.overlap import find_top_matches, find_overlapping_sets
from reelkeep.plans.audience.affinity import find_similar_titles
from reelkeep.schemas import VOTES_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, make_df, make_random_votes


def make_skewed_sets():
    """Return sets keyed by ID and their rows, duplicated and mixed with null IDs and elements."""
    rng, sets = random.Random(9), defaultdict(set)
    for element, count in enumerate([70, 50, *[14] * 75, *[5] * 60, *[1] * 40]):
        for set_id in rng.sample(range(200), count):
            sets[f"set {set_id}"].add(element)
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    nulls = [
        *((None, element) for element in range(100)),
        *((set_id, None) for set_id in sets),
    ]
    return sets, rows * 2 + nulls


def test_candidates_below_min_overlap_are_shuffled_once(
    spark, as_if_large, shuffled_bytes
):
    # Each voter likes about 80 titles; few of the 1.3 million pairs share three such voters.
    votes = make_random_votes(spark, 80_000, 400, 4000)
    assert not find_similar_titles(votes).isEmpty()
    assert shuffled_bytes() < 20 * 1_300_000


@pytest.mark.parametrize(
    ("crowd", "min_shared"), [(0, 3), (10, 2), (10, 4), (30, 3), (100, 3)]
)
def test_pairs_are_independent_of_frequency_threshold(spark, crowd, min_shared):
    sets, rows = make_skewed_sets()
    df = make_df(spark, "id string, element int", rows)
    result = find_overlapping_sets(df, "id", "element", min_shared, crowd=crowd)
    assert_same_rows(
        result, [p for p in brute_force.jaccard_pairs(sets) if p[2] >= min_shared]
    )


def test_top_matches_are_exact_with_nulls_duplicates_and_mixed_frequencies(
    spark, as_if_large
):
    sets, rows = make_skewed_sets()
    matches_by_id = defaultdict(list)
    for left, right, shared, similarity in brute_force.jaccard_pairs(sets):
        if shared >= 3:
            matches_by_id[left].append((-similarity, right, shared))
            matches_by_id[right].append((-similarity, left, shared))
    expected = [
        (set_id, rank, match_id, shared, -neg_similarity)
        for set_id, matches in matches_by_id.items()
        for rank, (neg_similarity, match_id, shared) in enumerate(
            sorted(matches)[:3], 1
        )
    ]
    df = make_df(spark, "id string, element int", rows)
    assert_same_rows(find_top_matches(df, "id", "element", 3, 3, crowd=10), expected)


def test_empty_votes_return_no_similar_titles(spark):
    assert find_similar_titles(make_df(spark, VOTES_SCHEMA, [])).isEmpty()
