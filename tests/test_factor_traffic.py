"""Matrix factorization sends factors to the ratings instead of shuffling normal equations."""

from reelkeep.plans.models.tastes import predict_held_out_votes
from reelkeep.plans.votes import final_votes
from tests.support import make_random_votes, collect_tuples


def test_vote_prediction_shuffle_bytes_per_vote_are_bounded(
    spark, as_if_large, shuffled_bytes
):
    votes_df = make_random_votes(spark, 90_000, 5000, 3000)
    predictions = predict_held_out_votes(votes_df).collect()
    assert shuffled_bytes() < 200 * 90_000
    assert len(predictions) == final_votes(votes_df).filter("event_id % 5 = 0").count()


def test_predicts_scale_midpoint_without_training_votes(spark):
    predictions_df = predict_held_out_votes(make_random_votes(spark, 1, 1, 1))
    assert collect_tuples(predictions_df.select("predicted")) == [(5.5,)]
