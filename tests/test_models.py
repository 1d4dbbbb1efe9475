"""Test that the ML jobs beat simple baselines on held-out data without leaking it into training."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkeep.plans.models import jobs, languages, tastes, title_facts
from reelkeep.plans.models.segments import assign_audience_segments
from reelkeep.schemas import AKAS_SCHEMA, BASICS_SCHEMA, VOTES_SCHEMA
from reelkeep.sources.tables import Tables
from tests import brute_force
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_df,
    query_records,
    collect_tuples,
)

CUTOFF = datetime(2024, 3, 15)


@pytest.fixture
def tables(spark, rough_dir):
    return Tables(spark, rough_dir)


def is_held_out(title_id):
    return title_id[-1:] in ("0", "5")


def replace_held_out_values(df, id_col, label_col, value):
    """Replace non-null values of `label_col` with `value` for held-out titles."""
    held_out = F.col(id_col).rlike(r"[05]\z") & F.col(label_col).isNotNull()
    return df.withColumn(label_col, F.when(held_out, value).otherwise(F.col(label_col)))


def expected_roles(labels):
    return [
        (title, "fill" if label is None else "test", label)
        for title, label in labels.items()
        if label is None or is_held_out(title)
    ]


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def test_runtime_imputation(spark, rough_dir, tables):
    titles = {
        title["tconst"]: title for title in query_records(rough_dir, "distinct_titles")
    }
    runtimes = {
        key: max(title["runtimeMinutes"] or 0, 0) or None
        for key, title in titles.items()
    }
    by_type = defaultdict(list)
    for key, runtime in runtimes.items():
        if runtime and not is_held_out(key):
            by_type[titles[key]["titleType"]].append(runtime)

    predictions = collect_tuples(jobs.runtime_imputation(spark, rough_dir))

    assert_same_rows([row[:3] for row in predictions], expected_roles(runtimes))
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    test_rows = [
        row
        for row in predictions
        if row[1] == "test" and titles[row[0]]["titleType"] in by_type
    ]
    model_error = median(abs(actual - predicted) for *_, actual, predicted in test_rows)
    baseline_error = median(
        abs(row[2] - median(by_type[titles[row[0]]["titleType"]])) for row in test_rows
    )
    assert model_error <= 0.9 * baseline_error

    capped_runtime = F.least("runtimeMinutes", F.lit(3))
    perturbed_df = replace_held_out_values(
        tables.basics, "tconst", "runtimeMinutes", capped_runtime
    )
    rerun_df = title_facts.impute_runtimes(perturbed_df).select("tconst", "predicted")
    assert_same_rows(rerun_df, [(row[0], row[3]) for row in predictions], within=1e-8)


def test_rating_forecast(spark, rough_dir, tables):
    ratings = {
        row["tconst"]: row["averageRating"]
        for row in query_records(rough_dir, "current_updates")
    }
    labels = {
        t["tconst"]: ratings.get(t["tconst"])
        for t in query_records(rough_dir, "distinct_titles")
    }
    train_mean = fmean(
        label for key, label in labels.items() if label and not is_held_out(key)
    )

    predictions = collect_tuples(jobs.unrated_title_forecast(spark, rough_dir))

    assert_same_rows([row[:3] for row in predictions], expected_roles(labels))
    assert all(1 <= predicted <= 10 for *_, predicted in predictions)
    test_pairs = [
        (actual, predicted)
        for _, role, actual, predicted in predictions
        if role == "test"
    ]
    model_rmse = root_mean_square(
        actual - predicted for actual, predicted in test_pairs
    )
    assert model_rmse <= 0.92 * root_mean_square(
        actual - train_mean for actual, _ in test_pairs
    )

    perturbed_df = replace_held_out_values(
        tables.updates, "tconst", "averageRating", 11 - F.col("averageRating")
    )
    rerun_df = title_facts.forecast_ratings(tables.basics, perturbed_df).select(
        "tconst", "predicted"
    )
    assert_same_rows(rerun_df, [(row[0], row[3]) for row in predictions], within=1e-8)


def test_genre_prediction(spark, rough_dir, tables):
    genres = {
        t["tconst"]: t["genre_list"] or None
        for t in query_records(rough_dir, "distinct_titles")
    }
    train_labels = [
        genre_list
        for key, genre_list in genres.items()
        if genre_list and not is_held_out(key)
    ]
    genre_counts = Counter(genre for genre_list in train_labels for genre in genre_list)
    baseline_genre = genre_counts.most_common(1)[0][0]

    predictions = collect_tuples(jobs.genre_prediction(spark, rough_dir))

    assert_same_rows(
        [row[:2] for row in predictions], [row[:2] for row in expected_roles(genres)]
    )
    assert all(predicted in genre_counts for *_, predicted in predictions)
    test_pairs = [
        (genres[key], predicted)
        for key, role, _, predicted in predictions
        if role == "test"
    ]
    hits = sum(predicted in actual for actual, predicted in test_pairs)
    assert hits >= 1.5 * sum(baseline_genre in actual for actual, _ in test_pairs)

    perturbed_genres = F.regexp_replace("genres", "[^, ]+", "Opera")
    rerun_df = title_facts.suggest_genres(
        replace_held_out_values(tables.basics, "tconst", "genres", perturbed_genres)
    )
    assert_same_rows(
        rerun_df.select("tconst", "predicted_genre"),
        [(row[0], row[3]) for row in predictions],
    )


def test_language_imputation(spark, rough_dir, tables):
    sql = """SELECT DISTINCT titleId, title, language FROM title_akas
             WHERE titleId IS NOT NULL AND trim(title, ' ') <> ''"""
    expected = [
        row
        for row in collect_tuples(query_duckdb(rough_dir, sql))
        if row[2] is None or is_held_out(row[0])
    ]

    predictions = collect_tuples(jobs.name_language_fill(spark, rough_dir))

    assert_same_rows([row[:3] for row in predictions], expected)
    title_languages = {(title, predicted) for _, title, _, _, predicted in predictions}
    assert (
        len(title_languages) == len(dict(title_languages))
        and None not in dict(title_languages).values()
    )
    assert fmean(row[2] == row[4] for row in predictions if row[3] == "test") >= 0.85

    rerun_df = languages.fill_languages(
        replace_held_out_values(tables.akas, "titleId", "language", "xx")
    )
    assert (
        set(collect_tuples(rerun_df.select("title", "predicted_language")))
        == title_languages
    )


def test_vote_prediction(spark, rough_dir, tables):
    votes = brute_force.final_votes(query_records(rough_dir, "distinct_votes"))
    train_votes = [vote for vote in votes if vote["event_id"] % 5]
    by_title = brute_force.ratings_by_title(train_votes)
    global_mean = fmean(vote["rating"] for vote in train_votes)

    predictions = collect_tuples(jobs.vote_prediction(spark, rough_dir))

    get_fields = itemgetter("event_id", "voter_id", "tconst", "rating")
    held_out = [get_fields(vote) for vote in votes if vote["event_id"] % 5 == 0]
    assert_same_rows([row[:4] for row in predictions], held_out)
    assert all(1 <= predicted <= 10 for *_, predicted in predictions)
    model_rmse = root_mean_square(
        rating - predicted for *_, rating, predicted in predictions
    )
    baseline_rmse = root_mean_square(
        row[3] - fmean(by_title.get(row[2], [global_mean])) for row in predictions
    )
    assert model_rmse <= 0.95 * baseline_rmse

    flipped_rating = F.when(F.col("event_id") % 5 == 0, 11 - F.col("rating")).otherwise(
        F.col("rating")
    )
    rerun_df = tastes.predict_held_out_votes(
        tables.votes.withColumn("rating", flipped_rating)
    )
    expected = [(row[0], row[4]) for row in predictions]
    assert_same_rows(rerun_df.select("event_id", "predicted"), expected, within=1e-8)


def test_movie_recommendations(spark, rough_dir, tables):
    titles = query_records(rough_dir, "distinct_titles")
    movies = {title["tconst"] for title in titles if title["titleType"] == "movie"}
    train_movies = defaultdict(set)
    test_movies = defaultdict(set)
    for vote in query_records(rough_dir, "distinct_votes"):
        if vote["voter_id"] is not None and vote["tconst"] in movies:
            split = train_movies if vote["received_at"] < CUTOFF else test_movies
            split[vote["voter_id"]].add(vote["tconst"])
    voter_counts = Counter(movie for rated in train_movies.values() for movie in rated)
    popular = sorted(voter_counts, key=lambda movie: (-voter_counts[movie], movie))
    active_voters = {
        voter: rated for voter, rated in train_movies.items() if len(rated) >= 5
    }

    recommendations = collect_tuples(jobs.movie_recommendations(spark, rough_dir))

    assert_same_rows(
        [row[:2] for row in recommendations],
        [(v, n) for v in active_voters for n in range(1, 11)],
    )
    assert len({(voter, movie) for voter, _, movie in recommendations}) == len(
        recommendations
    )
    assert all(
        movie in voter_counts and movie not in train_movies[voter]
        for voter, _, movie in recommendations
    )
    baseline_hits = sum(
        len(
            test_movies[voter].intersection(
                [movie for movie in popular if movie not in rated][:10]
            )
        )
        for voter, rated in active_voters.items()
    )
    assert (
        sum(movie in test_movies[voter] for voter, _, movie in recommendations)
        >= 1.15 * baseline_hits
    )

    train_df = tables.votes.filter(
        "received_at < TIMESTAMP_NTZ '2024-03-15'"
    ).repartition(3)
    assert_same_rows(
        tastes.recommend_movies(train_df, tables.basics, CUTOFF), recommendations
    )


def test_recommends_remaining_movies_when_voter_has_rated_nearly_all(spark):
    movies = [{"tconst": f"m{index:03d}", "titleType": "movie"} for index in range(200)]
    rated = [(1, movie["tconst"]) for movie in movies[:198]] + [
        (2, "m198"),
        (2, "m199"),
    ]
    received_at = datetime(2024, 1, 1)
    rows = [
        (n, movie, 7, None, voter, received_at)
        for n, (voter, movie) in enumerate(rated)
    ]
    recommendations_df = tastes.recommend_movies(
        make_df(spark, VOTES_SCHEMA, rows),
        make_df(spark, BASICS_SCHEMA, movies),
        CUTOFF,
    )
    assert_same_rows(recommendations_df, [(1, 1, "m198"), (1, 2, "m199")])


def test_voter_segments(spark, rough_dir):
    genres = {
        t["tconst"]: t["genre_list"]
        for t in query_records(rough_dir, "distinct_titles")
    }
    rated = defaultdict(set)
    for vote in query_records(rough_dir, "distinct_votes"):
        if vote["voter_id"] is not None and genres.get(vote["tconst"]):
            rated[vote["voter_id"]].add(vote["tconst"])
    all_genres = sorted(
        {genre for genre_list in genres.values() for genre in genre_list}
    )

    assignments = collect_tuples(jobs.voter_segments(spark, rough_dir))

    active_voters = [
        (voter, len(titles)) for voter, titles in rated.items() if len(titles) >= 10
    ]
    assert_same_rows([row[:2] for row in assignments], active_voters)
    segments = np.array([segment for *_, segment in assignments])
    profiles = np.array(
        [
            [
                fmean(genre in genres[title] for title in rated[voter])
                for genre in all_genres
            ]
            for voter, *_ in assignments
        ]
    )

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == set(range(6))
    inertia = sum(
        sum_squared_deviations(profiles[segments == segment]) for segment in range(6)
    )
    assert inertia <= 0.7 * sum_squared_deviations(profiles)


def test_segmentation_separates_voters_by_rare_genres_at_high_cardinality(spark):
    titles = [{"tconst": f"{n}", "genres": f"common {n // 2}"} for n in range(1200)]
    titles += [{"tconst": f"rare {n}", "genres": f"rare {n}"} for n in range(70)]
    votes = [{"voter_id": -1, "tconst": f"{n}", "rating": 5} for n in range(1200)]
    votes += [
        {"voter_id": n, "tconst": f"rare {n // 2}", "rating": 5} for n in range(140)
    ]
    assignments_df = assign_audience_segments(
        make_df(spark, VOTES_SCHEMA, votes),
        make_df(spark, BASICS_SCHEMA, titles),
        71,
        1,
    )
    genre_segment_pairs = {
        (n // 2, segment) for n, _, segment in collect_tuples(assignments_df) if n >= 0
    }
    assert (
        len(genre_segment_pairs)
        == len({segment for _, segment in genre_segment_pairs})
        == 70
    )


def test_language_classifier_learns_all_300_classes(spark):
    # Each synthetic language uses a single unique character.
    akas = [
        {"titleId": f"tt{n}{suffix}", "title": chr(0x4E00 + n) * 4, "language": f"l{n}"}
        for n in range(300)
        for suffix in (0, 1)
    ]
    predictions_df = languages.fill_languages(make_df(spark, AKAS_SCHEMA, akas))
    assert predictions_df.filter("predicted_language = language").count() == 300


def test_runtime_model_uses_rare_title_types_despite_many_frequent_words(spark):
    def make_titles(title_type, minutes, num_rows, name_fn):
        attributes = {"titleType": title_type, "runtimeMinutes": minutes}
        rows = [
            {"tconst": f"{title_type}{n}1", "primaryTitle": name_fn(n), **attributes}
            for n in range(num_rows)
        ]
        return [*rows, {"tconst": title_type, "titleType": title_type}]

    movies = make_titles(
        "movie", 90, 3000, lambda n: " ".join(f"w{(6 * n + k) % 600}" for k in range(6))
    )
    rows = (
        movies
        + make_titles("clip", 2, 20, lambda _: "")
        + make_titles("epic", 600, 20, lambda _: "")
    )
    predictions_df = title_facts.impute_runtimes(make_df(spark, BASICS_SCHEMA, rows))
    predicted = dict(collect_tuples(predictions_df.select("tconst", "predicted")))
    assert (
        predicted["clip"] < 5
        and 80 < predicted["movie"] < 100
        and predicted["epic"] > 300
    )
