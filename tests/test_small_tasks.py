"""Tests that task count, not task size, grows with vote volume at any shuffle partition setting."""

from reelkeep import workspace
from reelkeep.plans.models import segments
from tests.support import make_random_votes


def test_profile_aggregation_partitions_scale_with_vote_volume(
    spark, as_if_large, monkeypatch
):
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = workspace.materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(segments, "materialize", spy_materialize)
    monkeypatch.setattr(workspace, "_STORED_BYTES_PER_PARTITION", 1000)
    basics = spark.range(50).selectExpr(
        "string(id) AS tconst", "string(id % 2) AS genres"
    )
    original_conf = spark.conf.getAll

    result = segments.assign_audience_segments(
        make_random_votes(spark, 4000, 100, 50), basics, 2, 1
    )

    assert result.count() == 100 and spark.conf.getAll == original_conf
    assert len(
        materialized["genre-counts"].inputFiles()
    ) > 3 * workspace.get_shuffle_partitions(spark)
