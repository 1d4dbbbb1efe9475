"""Naive single-machine reference implementations of jobs that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np
import regex


def components(edges: Iterable[tuple]) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node: dict[Hashable, set] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def jaccard_pairs(sets: dict[Hashable, set]) -> list[tuple]:
    """Return (smaller ID, larger ID, intersection size, Jaccard index) per overlapping pair."""
    return [
        (a, b, len(intersection), len(intersection) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if (intersection := sets[a] & sets[b])
    ]


def pieces(title: str) -> set[str]:
    normalized = regex.sub(r"[^\p{L}\p{M}\p{N}]", "", title.lower())
    return {normalized[start : start + 3] for start in range(len(normalized) - 2)}


def final_votes(votes: list[dict]) -> list[dict]:
    sorted_votes = sorted(
        (v for v in votes if v["voter_id"] is not None), key=lambda v: v["event_id"]
    )
    return list(
        {(vote["voter_id"], vote["tconst"]): vote for vote in sorted_votes}.values()
    )


def ratings_by_title(votes: list[dict]) -> dict[str, list[int]]:
    ratings = defaultdict(list)
    for vote in votes:
        ratings[vote["tconst"]].append(vote["rating"])
    return ratings


def core(edges: list[dict], sides: tuple[str, str], k: int) -> list[dict]:
    while True:
        degrees = Counter((side, edge[side]) for edge in edges for side in sides)
        remaining_edges = [
            edge
            for edge in edges
            if all(degrees[side, edge[side]] >= k for side in sides)
        ]
        if len(remaining_edges) == len(edges):
            return remaining_edges
        edges = remaining_edges


def adjusted_ratings(votes: list[dict], penalty: float) -> dict[str, float]:
    """Return global mean plus title bias, from the normal equations with voter terms eliminated."""
    titles, title_idx = np.unique(
        [vote["tconst"] for vote in votes], return_inverse=True
    )
    voters, voter_idx = np.unique(
        [vote["voter_id"] for vote in votes], return_inverse=True
    )
    ratings = np.array([vote["rating"] for vote in votes], dtype=float)
    observed, residuals = np.zeros((2, len(titles), len(voters)))
    observed[title_idx, voter_idx] = 1
    residuals[title_idx, voter_idx] = ratings - ratings.mean()
    weights = observed / (observed.sum(axis=0) + penalty)
    normal_matrix = np.diag(observed.sum(axis=1) + penalty) - weights @ observed.T
    title_biases = np.linalg.solve(
        normal_matrix, residuals.sum(axis=1) - weights @ residuals.sum(axis=0)
    )
    return dict(zip(titles.tolist(), (ratings.mean() + title_biases).tolist()))


def page_rank(edges: list[tuple], damping: float) -> list[tuple]:
    """Return (node, in-degree, out-degree, PageRank score) using the dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=int)
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] += 1
    out_degrees = adjacency.sum(axis=0)
    transition = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * transition, teleport)
    return list(
        zip(
            nodes, adjacency.sum(axis=1).tolist(), out_degrees.tolist(), scores.tolist()
        )
    )
