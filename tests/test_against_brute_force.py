"""Test the iterative and approximate jobs against exact single-machine reference results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean

from reelkeep.plans.audience import jobs as audience
from reelkeep.plans.quality import jobs as quality
from reelkeep.plans.ratings import jobs as ratings
from reelkeep.plans.titles import jobs as titles
from reelkeep.streaming import jobs as streams
from tests import brute_force
from tests.support import query_duckdb, assert_same_rows, query_records, collect_tuples


def load_movies(data_dir):
    return [
        row
        for row in query_records(data_dir, "distinct_titles")
        if row["titleType"] == "movie"
    ]


def load_votes_with_voter_id(data_dir):
    return [
        vote
        for vote in query_records(data_dir, "distinct_votes")
        if vote["voter_id"] is not None
    ]


def assert_counts_are_close(count_pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in count_pairs]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert fmean(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99


def test_near_duplicates_have_high_recall_and_no_false_positives(spark, rough_dir):
    shingles_by_year = defaultdict(dict)
    for movie in load_movies(rough_dir):
        if movie["startYear"] is not None and movie["primaryTitle"] is not None:
            shingles_by_year[movie["startYear"]][movie["tconst"]] = brute_force.pieces(
                movie["primaryTitle"]
            )
    expected = {
        (a, b, year, similarity)
        for year, shingle_sets in shingles_by_year.items()
        for a, b, _, similarity in brute_force.jaccard_pairs(shingle_sets)
        if similarity >= 0.7
    }

    actual = collect_tuples(quality.near_duplicate_movies(spark, rough_dir))

    missed = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(missed) <= math.ceil(0.05 * len(expected)) < len(expected)
    assert all(similarity < 1 for *_, similarity in missed)


def test_duplicate_clusters_match_connected_components_of_shared_names(
    spark, rough_dir
):
    movies = {movie["tconst"]: movie for movie in load_movies(rough_dir)}
    names = collect_tuples(
        query_duckdb(rough_dir, "SELECT titleId, title FROM title_akas")
    )
    for key, movie in movies.items():
        names += [(key, movie["primaryTitle"]), (key, movie["originalTitle"])]
    keys_by_year_and_name = defaultdict(list)
    for key, name in names:
        if (
            key in movies
            and movies[key]["startYear"] is not None
            and (name or "").strip(" ")
        ):
            keys_by_year_and_name[
                movies[key]["startYear"], name.lower().strip(" ")
            ].append(key)
    components = brute_force.components(
        edge for keys in keys_by_year_and_name.values() for edge in pairwise(keys)
    )
    clusters = {key: components.get(key, {key}) for key in movies}

    assert_same_rows(
        quality.duplicate_movie_clusters(spark, rough_dir),
        [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()],
    )


def test_debiased_ratings_converge_to_least_squares_optimum(spark, rough_dir):
    votes = brute_force.final_votes(query_records(rough_dir, "distinct_votes"))
    adjusted = brute_force.adjusted_ratings(votes, penalty=5)
    expected = [
        (title, len(title_ratings), fmean(title_ratings), adjusted[title])
        for title, title_ratings in brute_force.ratings_by_title(votes).items()
    ]
    assert_same_rows(ratings.debiased_ratings(spark, rough_dir), expected, within=1e-8)


def test_regular_voter_ratings_use_5_core(spark, rough_dir):
    votes = brute_force.final_votes(query_records(rough_dir, "distinct_votes"))
    all_ratings = brute_force.ratings_by_title(votes)
    core_ratings = brute_force.ratings_by_title(
        brute_force.core(votes, ("voter_id", "tconst"), 5)
    )
    expected = [
        (
            title,
            len(title_ratings),
            fmean(title_ratings),
            len(all_ratings[title]),
            fmean(all_ratings[title]),
        )
        for title, title_ratings in core_ratings.items()
    ]
    assert_same_rows(ratings.regular_voter_ratings(spark, rough_dir), expected)


def test_title_centrality_matches_reference_pagerank(spark, rough_dir):
    timestamped_votes = [
        vote for vote in load_votes_with_voter_id(rough_dir) if vote["ts"] is not None
    ]
    timestamped_votes.sort(
        key=lambda vote: (vote["voter_id"], vote["ts"], vote["event_id"])
    )
    transitions = [
        (a["tconst"], b["tconst"])
        for a, b in pairwise(timestamped_votes)
        if a["voter_id"] == b["voter_id"] and a["tconst"] != b["tconst"]
    ]
    expected = brute_force.page_rank(transitions, damping=0.85)
    assert_same_rows(audience.title_centrality(spark, rough_dir), expected, within=1e-7)


def test_approx_title_audience_is_close_to_exact_counts(spark, rough_dir):
    exact_counts = query_duckdb(
        rough_dir,
        """SELECT tconst, count(*), count(DISTINCT voter_id) FROM rating_votes
           WHERE tconst IS NOT NULL AND voter_id IS NOT NULL AND rating BETWEEN 1 AND 10
           GROUP BY tconst""",
    )
    expected = sorted(collect_tuples(exact_counts))

    actual = sorted(collect_tuples(audience.approx_title_audience(spark, rough_dir)))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert min(voters for *_, voters in actual) >= 1
    assert_counts_are_close((a[2], b[2]) for a, b in zip(actual, expected))


def test_approx_weekly_reach_is_close_to_exact_counts(spark, rough_dir):
    genres = {
        row["tconst"]: row["genre_list"]
        for row in query_records(rough_dir, "distinct_titles")
    }
    voters = defaultdict(set)
    for vote in load_votes_with_voter_id(rough_dir):
        for genre in genres.get(vote["tconst"], []) if vote["ts"] else []:
            voters[genre, vote["ts"].date()].add(vote["voter_id"])

    actual = collect_tuples(audience.approx_weekly_reach(spark, rough_dir))

    assert sorted(row[:2] for row in actual) == sorted(voters)
    count_pairs = []
    for genre, day, daily_estimate, weekly_estimate in actual:
        weekly_voters = set().union(
            *(voters.get((genre, day - timedelta(lag)), ()) for lag in range(7))
        )
        count_pairs += [
            (daily_estimate, len(voters[genre, day])),
            (weekly_estimate, len(weekly_voters)),
        ]
    assert_counts_are_close(count_pairs)


def test_approx_runtime_percentiles_are_within_rank_error(spark, rough_dir):
    runtimes = defaultdict(list)
    for title in query_records(rough_dir, "distinct_titles"):
        if title["runtimeMinutes"] is not None:
            runtimes[title["titleType"], title["decade"]].append(
                title["runtimeMinutes"]
            )

    actual = collect_tuples(titles.approx_runtime_percentiles(spark, rough_dir))

    assert Counter(row[:2] for row in actual) == Counter(runtimes.keys())
    for title_type, decade, count, *estimates in actual:
        group = runtimes[title_type, decade]
        assert count == len(group) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in group
            assert (
                sum(value < estimate for value in group) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in group) >= (quantile - 0.005) * count
            )


def test_approx_hot_titles_are_within_error_bounds(spark, rough_dir):
    sql = "SELECT tconst, count(*) FROM rating_votes WHERE tconst IS NOT NULL GROUP BY tconst"
    exact_counts = dict(collect_tuples(query_duckdb(rough_dir, sql)))
    total = sum(exact_counts.values())

    actual = collect_tuples(streams.approx_hot_titles(spark, rough_dir))

    assert {title for title, *_ in actual} >= {
        t for t, n in exact_counts.items() if n >= 0.0002 * total
    }
    for title, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[title] >= 0.0001 * total
        assert abs(estimate - exact_counts[title]) <= math.ceil(0.0001 * total)
