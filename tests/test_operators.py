"""Tests for the generic operators on small, skewed inputs spread over many partitions."""

import random
from collections import defaultdict
from itertools import combinations, count, islice, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkeep.operators import masks
from reelkeep.operators.asof import join_as_of
from reelkeep.operators.candidates import candidate_pairs
from reelkeep.operators.components import connected_components
from reelkeep.operators.cores import k_core_edges
from reelkeep.operators.factorization import factorize
from reelkeep.operators.fixed_point import ConvergenceError, fixed_point
from reelkeep.operators.gaps import first_unused_ranks
from reelkeep.operators.joins import SaltedTable, join_salted, join_skewed
from reelkeep.operators.minhash import choose_band_layout, find_similar_pairs
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.overlap import find_top_matches, find_overlapping_sets
from reelkeep.operators.pagerank import page_rank
from reelkeep.operators.ranking import top_n_per_group, top_n_per_step
from reelkeep.plans.names import markets
from reelkeep.workspace import LoopState
from tests import brute_force
from tests.support import assert_same_rows, get_final_plan, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_fraction(rows):
    sizes = [
        size for _, size in collect_tuples(rows.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, rows=20_000):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 999)
    return spark.range(rows, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [join_skewed, join_salted])
def test_skewed_and_salted_joins_match_plain_join(spark, join, how):
    left = make_df(
        spark, "key string, a int", [("x", 1), ("x", 2), ("", 3), (None, 4), ("y", 5)]
    )
    right = make_df(
        spark, "key string, b int", [("x", 6), ("x", 7), (None, 8), ("", 9), ("z", 0)]
    )
    assert_same_rows(
        join(left, right, "key", how), collect_tuples(left.join(right, "key", how))
    )


def test_skewed_join_splits_skewed_partitions_unlike_plain_join(spark):
    df = make_skewed_df(spark)
    counts = df.groupBy("key").count()

    def uses_skew_join(joined):
        return "skew=true" in get_final_plan(
            joined.groupBy("key").agg(F.max("id"), F.max("count"))
        )

    assert uses_skew_join(join_skewed(df, counts, "key"))
    assert not uses_skew_join(df.join(counts, "key"))


def test_skewed_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        join_skewed(make_df(spark, "id int", [(1,)]), spark.range(2), "id")


def test_salted_join_distributes_duplicate_keys_on_either_side(spark):
    skewed_df = make_skewed_df(spark).select("key")
    unique_df = spark.range(-1, 999).toDF("key")
    for left, right in ((skewed_df, unique_df), (unique_df, skewed_df)):
        joined = join_salted(left, right, "key", both_sides=True)
        assert largest_partition_fraction(joined) < 0.35
        assert_same_rows(joined, collect_tuples(skewed_df))


def test_salted_join_distributes_hot_key_from_single_input_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=3).selectExpr(
        "greatest(id, 9999) AS key"
    )
    joined = join_salted(skewed_df, spark.range(30_000).toDF("key"), "key")
    counts = (
        joined.withColumn("task", F.spark_partition_id()).groupBy("key", "task").count()
    )
    hot_key_counts = [
        row_count for key, _, row_count in collect_tuples(counts) if key == 9999
    ]
    assert sum(hot_key_counts) == 10_000 and len(hot_key_counts) >= 3


def test_salted_join_handles_many_to_many_hot_key(spark):
    left = make_skewed_df(spark, rows=100)
    right = left.withColumnRenamed("id", "other_id")
    joined = join_salted(left, right, "key", both_sides=True).select(
        "key", "id", "other_id"
    )
    assert_same_rows(joined, collect_tuples(left.join(right, "key")))


def test_salted_table_distributes_hot_key_and_joins_each_row_once(spark):
    df = make_skewed_df(spark)
    counts = df.groupBy("key").count()
    with SaltedTable(df, "key", "id") as salted:
        joined = salted.join(counts)
        assert largest_partition_fraction(joined) < 0.3
        assert_same_rows(joined, collect_tuples(df.join(counts, "key")))


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(spark, n):
    df = spark.range(4000).withColumn("key", F.when(F.col("id") >= 2, 1))
    expected = [
        (0, None, 2),
        (1, None, 1),
        *((4000 - rank, 1, rank) for rank in range(1, n + 1)),
    ]
    assert_same_rows(top_n_per_group(df, ["key"], [F.desc("id")], n), expected)


@pytest.mark.parametrize("offset", [1, 7, 120])
def test_ordered_groups_carry_state_across_slices(spark, offset):
    rng = random.Random(3)
    keys = rng.choices(["a", "hot", "hot", "hot", "hot", "z"], k=400) + ["lone"]
    rows = [
        (k, n, rng.randrange(-9, 9), n if n % 97 == 5 else None)
        for n, k in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        totals, last_mark = [], None
        for row in (row for row in rows if row[0] == key):
            totals.append(row[2] + (totals[-1] if totals else 0))
            lagged = totals[-1 - offset] if len(totals) > offset else None
            expected.append((row[1], len(totals), totals[-1], last_mark, lagged))
            last_mark = last_mark if row[3] is None else row[3]

    ordered = (
        OrderedGroups.of(
            make_df(spark, "key string, n int, x int, mark int", rows), ["key"], ["n"]
        )
        .with_running_sums(number=F.lit(1), total=F.col("x"))
        .with_previous("last_mark", F.col("mark"))
        .with_lag("lagged", "total", offset, number="number")
    )
    assert_same_rows(
        ordered.rows.select("n", "number", "total", "last_mark", "lagged"), expected
    )


def test_top_n_per_step(spark):
    rng = random.Random(4)
    rows = [(n, *sorted(rng.sample(range(1, 70), 2))) for n in range(200)]
    expected = [
        (n, step, rank)
        for step in range(70)
        for rank, n in enumerate(
            [n for n, since, until in rows if since <= step < until][:3], 1
        )
    ]
    intervals = make_df(spark, "n int, since int, until int", rows)
    assert_same_rows(top_n_per_step(intervals, ["n"], 3), expected)


def test_ordered_groups_distribute_hot_key(spark):
    ordered = OrderedGroups.of(make_skewed_df(spark), ["key"], ["id"])
    numbered = ordered.with_running_sums(number=F.lit(1)).rows
    assert largest_partition_fraction(numbered.filter(F.col("number") > 0)) < 0.4


def test_as_of_join_returns_latest_state_at_or_before_each_event(spark):
    events = [("a", 1, None), ("a", 2, 4), ("a", 3, 5), ("a", 4, 99), ("b", 5, 5)]
    states = [
        ("a", 11, 5, "x"),
        ("a", 12, 5, None),
        ("a", 10, 9, "z"),
        ("a", 13, None, "never"),
    ]
    joined = join_as_of(
        make_df(spark, "key string, event int, at int", events),
        make_df(spark, "key string, state int, since int, value string", states),
        "key",
        event_order=("at", "event"),
        state_order=("since", "state"),
        columns=["state", "value"],
    )
    expected = [
        (1, None, None),
        (2, None, None),
        (3, 12, None),
        (4, 10, "z"),
        (5, None, None),
    ]
    assert_same_rows(joined.select("event", "state", "value"), expected)


@pytest.mark.parametrize("n", [1, 64, 150])
def test_first_unused_ranks(spark, n):
    used_ranks = {
        "nothing": [None],
        "far away": [10**12],
        "whole blocks": [*range(1, 192)],
        "scattered": [rank for rank in range(1, 3000) if rank % 400],
        "repeats": [2, 2, 63, 64, 64, None],
    }
    rows = [(key, rank) for key, ranks in used_ranks.items() for rank in ranks]
    df = make_df(spark, "key string, rank long", rows)
    expected = [
        (key, rank, position)
        for key, ranks in used_ranks.items()
        for position, rank in enumerate(
            islice((r for r in count(1) if r not in ranks), n), start=1
        )
    ]
    assert_same_rows(first_unused_ranks(df, ["key"], n), expected)


def test_large_bucket_is_tiled_without_missing_or_duplicate_pairs(spark):
    members = [("large", n) for n in range(120)] + [
        ("small", 1),
        ("small", 2),
        ("one", 3),
    ]
    pairs = candidate_pairs(
        make_df(spark, "bucket string, id int", members), ["bucket"], "id", 10
    )
    assert_same_rows(pairs, [*combinations(range(120), 2), (1, 2)])
    assert largest_partition_fraction(pairs) < 0.3


def test_passive_members_are_paired_only_with_active_members(spark):
    active = range(0, 60, 5)
    members = [("mixed", n, n not in active) for n in range(60)] + [
        ("idle", 1, True)
    ] * 2
    df = make_df(spark, "bucket string, id int, waits boolean", members)
    pairs = candidate_pairs(df, ["bucket"], "id", 10, passive="waits")
    assert_same_rows(
        pairs, [pair for pair in combinations(range(60), 2) if {*pair} & {*active}]
    )


def test_band_width_scales_with_input_size_and_bounds_miss_rate():
    for num_sets in (1, 10**4, 10**6, 10**9):
        bands, width = choose_band_layout(num_sets, 0.7, 0.002)
        assert (1 - 0.7**width) ** bands <= 0.002
        assert num_sets <= 10**width


def test_similar_pairs_have_high_recall_at_threshold(spark):
    starts = range(0, 40_000, 20)
    sets = [(n, [*range(n, n + 8)]) for n in starts]
    sets += [(n + 1, [*range(n + 1, n + 10)]) for n in starts]
    result = find_similar_pairs(make_df(spark, "id int, items array<int>", sets), 0.7)
    assert 1985 <= result.filter("similarity = 0.7").count() == result.count()


def test_similar_pairs_include_duplicate_sets_and_stay_within_group(spark):
    base = list("abcdefghij")
    near = list("abcdefghiX")
    far = list("abcdeVWXYZ")
    sets = [
        (1, 0, base),
        (2, 0, base[::-1] + base),
        (3, 0, near),
        (4, 0, far),
        (5, 1, base),
    ]
    sets += [(6, 0, []), (7, 0, []), (8, 0, None)]
    df = make_df(spark, "id int, year int, items array<string>", sets)
    result = find_similar_pairs(df, 0.7, ["year"])
    assert_same_rows(result, [(1, 2, 0, 1.0), (1, 3, 0, 9 / 11), (2, 3, 0, 9 / 11)])


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlapping_sets_are_exact_with_frequent_elements(spark, min_shared):
    rng = random.Random(5)
    sets = defaultdict(set)
    for element, frequency in enumerate([1.0, 0.9, 0.5, *[0.1] * 40]):
        for set_id in rng.sample(range(60), int(60 * frequency)):
            sets[set_id].add(element)
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    duplicated_df = make_df(spark, "id int, element int", rows * 2)
    result = find_overlapping_sets(duplicated_df, "id", "element", min_shared)
    assert_same_rows(
        result, [p for p in brute_force.jaccard_pairs(sets) if p[2] >= min_shared]
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_pruning_frequent_element_pairs_preserves_top_matches(spark, min_shared):
    rng = random.Random(6)
    sets = defaultdict(set)
    for element, frequency in enumerate(
        [1.0, 1.0, 1.0, 1.0, 0.9, 0.5, 0.3, *[0.02] * 90]
    ):
        for set_id in rng.sample(range(300), int(300 * frequency)):
            sets[set_id].add(element)
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]

    def get_top_three(pairs):
        matches_by_id = defaultdict(list)
        for left, right, _, similarity in pairs:
            matches_by_id[left].append((-similarity, right))
            matches_by_id[right].append((-similarity, left))
        return {
            set_id: sorted(matches)[:3] for set_id, matches in matches_by_id.items()
        }

    df = make_df(spark, "id int, element int", rows)
    result = collect_tuples(
        find_overlapping_sets(df, "id", "element", min_shared, best=3, crowd=50)
    )
    all_pairs = {*brute_force.jaccard_pairs(sets)}
    assert {*result} <= all_pairs and len(result) < len(all_pairs) / 5
    assert get_top_three(result) == get_top_three(all_pairs)


def assert_top_matches_are_exact(spark, frequencies, num_sets, **options):
    rng, sets = random.Random(8), defaultdict(set)
    for element, frequency in enumerate(frequencies):
        for set_id in rng.sample(range(num_sets), int(num_sets * frequency)):
            sets[set_id].add(element)
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    result = find_top_matches(
        make_df(spark, "id int, item int", rows), "id", "item", 3, 10, **options
    )

    incidence = np.zeros((num_sets, len(frequencies)), int)
    incidence[tuple(np.transpose(rows))] = 1
    shared = incidence @ incidence.T * (1 - np.eye(num_sets, dtype=int))
    similarity = (
        shared
        / np.maximum(incidence.sum(1)[:, None] + incidence.sum(1) - shared, 1)
        * (shared >= 3)
    )
    expected = [
        (
            set_id,
            rank,
            match_id,
            int(shared[set_id, match_id]),
            float(similarity[set_id, match_id]),
        )
        for set_id, top_ids in enumerate(
            np.argsort(-similarity, kind="stable")[:, :10].tolist()
        )
        for rank, match_id in enumerate(top_ids, start=1)
        if similarity[set_id, match_id]
    ]
    assert_same_rows(result, expected)


def test_independent_frequent_elements_generate_few_candidate_pairs(spark, monkeypatch):
    original_proposed_pairs = masks.proposed_pairs
    pair_counts = []

    def spy_proposed_pairs(*args):
        pair_counts.append((pairs := original_proposed_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(masks, "proposed_pairs", spy_proposed_pairs)
    assert_top_matches_are_exact(spark, [0.6] * 20, 4000)
    assert 0 < sum(pair_counts) < 0.3 * 4000**2


@pytest.mark.parametrize("crowded", [[1.0, 1.0, 0.9, 0.5, 0.3], [1.0] * 66 + [0.3] * 6])
def test_top_matches_are_exact_with_frequent_and_rare_elements(spark, crowded):
    assert_top_matches_are_exact(spark, [*crowded, *[0.03] * 90], 200, crowd=20)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    star = [(500, leaf) for leaf in range(300, 400)]
    edges = [*pairwise(range(150)), *star, (700, 701), (701, 700)]
    result = connected_components(make_df(spark, "a int, b int", [*edges, (900, 900)]))
    expected = [
        (node, min(c), len(c)) for node, c in brute_force.components(edges).items()
    ]
    assert_same_rows(result, expected)


def test_k_core_iteratively_prunes_dangling_path(spark):
    core = [(voter, title) for voter in (1, 2) for title in "ab"]
    tail = [(2, "c"), (3, "c"), (3, "d"), (4, "d"), (4, "e")]
    edges = make_df(spark, "voter int, title string", core + tail)
    assert_same_rows(k_core_edges(edges, "voter", "title", 2), core)
    assert_same_rows(k_core_edges(edges, "voter", "title", 3), [])


def test_k_core_reads_fewer_edges_in_later_iterations(spark, monkeypatch):
    core = [(voter, title) for voter in (1, 2) for title in (1, 2)]
    tail = [(2, 3), (3, 3), (3, 4), (4, 4), (4, 5)]
    leaf_edges = [(voter, 1) for voter in range(10, 200)]
    original_save, edge_counts = LoopState.save, []

    def spy_save(state, rows):
        saved = original_save(state, rows)
        edge_counts.extend([saved.count()] if "voter" in rows.columns else [])
        return saved

    monkeypatch.setattr(LoopState, "save", spy_save)
    edges = make_df(spark, "voter int, title int", core + tail + leaf_edges)
    assert_same_rows(k_core_edges(edges, "voter", "title", 2), core)
    assert edge_counts[0] == 8 and edge_counts[-1] < 8


def test_region_pairs_of_single_title_span_multiple_partitions(spark):
    regions = spark.range(2000).selectExpr("'tt1' AS titleId", "string(id) AS region")
    pairs = markets.explode_region_pairs(regions)
    assert pairs.count() == 2000 * 1999 // 2 and largest_partition_fraction(pairs) < 0.5


def test_page_rank_with_dangling_node_and_closed_cycle(spark):
    edges = [
        ("a", "b", 3),
        ("a", "end", 1),
        ("b", "c", 1),
        ("c", "b", 2),
        ("start", "a", 1),
    ]
    transitions = [
        (source, target) for source, target, weight in edges for _ in range(weight)
    ]
    result = page_rank(
        make_df(spark, "source string, target string, weight long", edges)
    )
    assert_same_rows(result, brute_force.page_rank(transitions, 0.85), within=1e-7)


def test_fixed_point_raises_when_values_do_not_converge(spark):
    initial = make_df(spark, "key int, value double", [(1, 0.0)])
    with pytest.raises(ConvergenceError):
        fixed_point(
            initial,
            lambda df: df.withColumn("value", F.col("value") + 1),
            1e-9,
            max_steps=2,
        )


def test_factorize_learns_opposite_preferences_and_solves_normal_equations(spark):
    ratings = [(u, i, 9 if u % 2 == i % 2 else 2) for u in range(30) for i in range(30)]
    train = [row for row in ratings if (row[0] + 3 * row[1]) % 7]
    schema = "user int, item int, rating int"

    model = factorize(
        make_df(spark, schema, train), "user", "item", rank=2, sweeps=2, penalty=1.0
    )

    holdout = make_df(spark, schema, [*(set(ratings) - set(train)), (99, 99, 5)])
    errors = [
        abs(rating - predicted)
        for *_, rating, predicted in collect_tuples(model.predict(holdout))
    ]
    assert max(errors) < 0.6
    items = dict(collect_tuples(model.items))
    design = np.array([[1, *items[item][1:]] for user, item, _ in train if user == 0])
    target = np.array(
        [r - model.mean - items[item][0] for user, item, r in train if user == 0]
    )
    expected = np.linalg.solve(
        design.T @ design + np.diag([3, 1, 1]), design.T @ target
    )
    assert dict(collect_tuples(model.users))[0] == pytest.approx(expected)
