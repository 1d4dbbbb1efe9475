"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import LoopState, materialize

_ORDERED_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node id) and the component's `size`.

    `edges` is an undirected edge list with two columns. Nodes that only have self-loops are
    omitted. Each step merges every node into the member of its neighbourhood with the smallest
    hash, which shrinks the node count by a constant factor for any graph shape. Even a long chain
    therefore takes O(log n) steps, and a hub's neighbours are never collected in one place. The
    first few steps use the smallest node id instead, which is enough for stars and cliques of
    duplicates.
    """
    state = LoopState("edges")
    edges = state.save(_normalize_edges(edges.toDF("a", "b")))
    merges = []
    while not merges or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, step=len(merges)), "leaders")
        merges.append(leaders)
        contracted = join_skewed(edges, leaders.toDF("a", "leader_a"), "a")
        contracted = join_skewed(contracted, leaders.toDF("b", "leader_b"), "b")
        contracted = contracted.select(
            F.col("leader_a").alias("a"), F.col("leader_b").alias("b")
        )
        edges = state.save(_normalize_edges(contracted))

    labels = merges.pop()
    for prev_leaders in reversed(merges):
        resolved = join_skewed(
            prev_leaders, labels.toDF("leader", "final"), "leader", "left"
        )
        labels = resolved.select("node", F.coalesce("final", "leader").alias("leader"))
    return _relabel_by_min_node(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    priorities = [
        F.xxhash64(col, F.lit(step)) if step >= _ORDERED_STEPS else F.lit(0)
        for col in "ab"
    ]
    endpoints = [
        F.struct(priority, F.col(col).alias("node"))
        for priority, col in zip(priorities, "ab")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    labels = materialize(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(labels, components, "leader").drop("leader")
