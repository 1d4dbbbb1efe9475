"""Test that tiled graph sums match a plain aggregation and iterations shuffle only values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkeep.operators import tiles
from reelkeep.operators.pagerank import page_rank
from tests.support import assert_same_rows, make_df, make_random_votes, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_skewed_target_is_split_into_tiles_and_finalized_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_MOST_EDGES_PER_TILE", 300)
    target_expr = "if(id % 2 = 0, 'hot', string(id % 301)) AS target"
    edges = spark.range(4000).selectExpr(
        "id DIV 2 AS source", target_expr, "id % 7 AS weight"
    )
    num_blocks = tiles.estimate_num_blocks(edges)
    sources, targets = (
        tiles.KeyBlocks(edges.select(column).distinct(), num_blocks)
        for column in ("source", "target")
    )
    tiled_edges = tiles.TiledEdges(edges, sources, targets)

    packed_sums = tiled_edges.sum_up(
        sources.pack(F.col("source"), F.lit(1)),
        lambda weights, values: weights * values,
        lambda sums: sums.T + 1,
        width=2,
    )

    expected = edges.groupBy("target").agg(
        F.expr("sum(weight * source) + 1"), F.sum("weight") + 1
    )
    result = targets.unpack(packed_sums).selectExpr(
        "target", "bigint(value[0])", "bigint(value[1])"
    )
    assert_same_rows(result, collect_tuples(expected))
    assert tiled_edges.tiles.agg(F.max(F.length("weights") / 8)).first()[0] < 800


def test_page_rank_shuffle_size_stays_close_to_edge_data_size(spark, shuffled_bytes):
    votes = make_random_votes(spark, 70_000, 5000, 5000)
    edges = votes.selectExpr(
        "string(voter_id) AS source", "tconst AS target", "rating AS weight"
    )
    assert sum(row.score for row in page_rank(edges).collect()) == pytest.approx(1)
    assert shuffled_bytes() < 150 * 70_000


def test_page_rank_of_empty_graph_is_empty(spark):
    assert (
        page_rank(
            make_df(spark, "source string, target string, weight long", [])
        ).count()
        == 0
    )
