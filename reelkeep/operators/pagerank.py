"""PageRank on a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.fixed_point import fixed_point
from reelkeep.operators.tiles import BLOCK, KeyBlocks, TiledEdges, estimate_num_blocks
from reelkeep.workspace import materialize, materialize_bucketed


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its `weight_in`, `weight_out` and `score`. Scores sum to 1.

    `edges` has `source`, `target` and a positive `weight`. With probability `damping` the random
    walk follows an edge, chosen by weight. Otherwise, or at a dangling node, it teleports.

    Teleportation is uniform over all nodes, so the scores are proportional to the solution of
    value = 1 + damping * inflow, which needs no special handling of dangling nodes.
    """
    edges = materialize(edges.select("source", "target", "weight"), "edges")
    weight, zero = F.col("weight"), F.lit(0)
    endpoints = edges.select("target", weight, zero).union(
        edges.select("source", zero, weight)
    )
    totals = [F.sum(column).alias(column) for column in ("weight_in", "weight_out")]
    nodes = (
        endpoints.toDF("node", "weight_in", "weight_out").groupBy("node").agg(*totals)
    )
    nodes = KeyBlocks(nodes, estimate_num_blocks(edges))
    tiled_edges = TiledEdges(edges, nodes, nodes)
    rates = nodes.pack(F.coalesce(F.try_divide(F.lit(damping), "weight_out"), zero))
    rates = materialize_bucketed(
        rates.toDF(BLOCK, "rate"), [BLOCK], nodes.count, "rates"
    )
    contribution = F.zip_with("value", "rate", lambda value, rate: value * rate).alias(
        "value"
    )

    def propagate(ranks: DataFrame) -> DataFrame:
        with_rates = ranks.repartition(nodes.count, BLOCK).join(
            rates.hint("merge"), BLOCK
        )
        contributions = with_rates.select(BLOCK, contribution)
        return tiled_edges.sum_up(
            contributions,
            lambda weights, values: weights * values,
            lambda inflow: 1 + inflow,
        )

    # Propagating twice per iteration halves the writes without adding passes over the edges.
    initial_ranks = nodes.pack(F.lit(1.0))
    packed = fixed_point(
        initial_ranks,
        lambda ranks: propagate(propagate(ranks)),
        tolerance,
        buckets=nodes.count,
    )
    final_ranks = materialize(
        nodes.unpack(packed).withColumn("value", F.col("value")[0]), "ranks"
    )
    score = F.col("value") / final_ranks.agg(F.sum("value")).scalar()
    return final_ranks.select("node", "weight_in", "weight_out", score.alias("score"))
