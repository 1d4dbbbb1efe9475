"""The k-core of a graph between two kinds of nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import LoopState

_REWRITE_THRESHOLD = 0.75


def k_core_edges(edges: DataFrame, left: str, right: str, k: int) -> DataFrame:
    """The largest subset of the edges in which every node of either kind has at least `k`.

    In each pass the nodes of both kinds with too few edges leave, and their neighbours' degrees
    fall. A pass scans the edges once, so they should be stored. They are rewritten whenever a
    quarter of them have gone, so later passes read fewer.
    """
    sides = left, right
    arcs = F.array(
        _directed_edge(sides, left, right), _directed_edge(sides, right, left)
    )
    is_weak = F.col("count") < k
    states = {name: LoopState(name) for name in ("degrees", "leaving", "edges")}

    def between(nodes: DataFrame, some: DataFrame) -> DataFrame:
        for side in sides:
            some = join_skewed(some, nodes.select(f"node.{side}"), side, "left_semi")
        return some

    degrees = edges.select(F.inline(arcs)).groupBy("node").count()
    stored_ends = None
    while True:
        degrees = states["degrees"].save(degrees)
        weak, live_ends = degrees.agg(F.count_if(is_weak), F.sum("count")).first()
        if not weak:
            return between(degrees, edges)
        stored_ends = stored_ends or live_ends
        if live_ends <= _REWRITE_THRESHOLD * stored_ends:
            edges = states["edges"].save(between(degrees, edges))
            stored_ends = live_ends
        # Stored, the leaving nodes have a known size, and few of them spare the edges a shuffle.
        leaving = states["leaving"].save(degrees.filter(is_weak))
        cut = join_skewed(edges.select(F.inline(arcs)), leaving, "node", "left_semi")
        lost = cut.groupBy("neighbour").count().toDF("node", "lost")
        staying = degrees.filter(~is_weak).join(lost, "node", "left")
        degrees = staying.selectExpr("node", "count - nvl(lost, 0) AS count")


def _directed_edge(sides: tuple[str, str], start: str, end: str) -> Column:
    """An edge in one direction. A node has a field for each kind, of which only its own is set."""

    def node(kind: str) -> Column:
        return F.struct(
            *(F.when(F.lit(side == kind), F.col(side)).alias(side) for side in sides)
        )

    return F.struct(node(start).alias("node"), node(end).alias("neighbour"))
