"""Test that rating debiasing shuffles only the bias terms between iterations."""

from reelkeep.plans.ratings.fairness import adjust_for_voter_bias
from tests.support import make_random_votes


def test_bias_adjustment_shuffle_bytes_per_vote_are_bounded(
    spark, as_if_large, shuffled_bytes
):
    assert (
        len(
            adjust_for_voter_bias(
                make_random_votes(spark, 70_000, 5000, 3000)
            ).collect()
        )
        == 3000
    )
    assert shuffled_bytes() < 160 * 70_000


def test_bias_adjustment_returns_no_rows_for_empty_input(spark):
    assert adjust_for_voter_bias(make_random_votes(spark, 0, 1, 1)).count() == 0
