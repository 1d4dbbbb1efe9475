"""Test the pivot-based range join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from reelkeep.llm.range_join import cluster_embeddings, assign_cells
from tests import brute_force
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(("dimensions", "cell_size"), [(4, 8), (64, 16)])
def test_neighbour_counts_and_clusters_match_brute_force(spark, dimensions, cell_size):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(200, dimensions))
    perturbed = centres[rng.integers(30, size=150)] + 0.27 * rng.normal(
        size=(150, dimensions)
    )
    collinear = centres[:1] * 2.0 ** np.arange(60)[:, None]
    vectors = np.vstack(
        [centres, perturbed, collinear, perturbed[:1].repeat(40, 0)]
    ).astype(np.float32)
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    ids = rng.permutation(len(vectors))

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    clusters = brute_force.components(ids[np.argwhere(adjacency)].tolist())
    expected = [
        (vec_id, degree - 1, min(clusters[vec_id]), vec_id == min(clusters[vec_id]))
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    assert_same_rows(
        cluster_embeddings(embeddings_df, cell_numbers=cell_size * dimensions), expected
    )


def test_only_boundary_vectors_are_replicated_to_other_cells(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 3)).tolist()
    vectors_df = make_df(spark, "id long, vector array<float>", enumerate(vectors))
    assigned_df = assign_cells(
        vectors_df.selectExpr("*", "1 AS label", "3 AS dimensions"), 0.05, 50
    )
    num_cells, replication_factor = assigned_df.selectExpr(
        "count(DISTINCT cells[0])", "avg(size(cells))"
    ).first()
    assert num_cells == 40 and 1 < replication_factor < 1.5


def test_invalid_rows_stay_unmatched_and_duplicates_cluster_together(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    unmatched += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    matched = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (1, [1e-40, 0.0], 1),
        (3, [3e38, 1e37], 1),
    ]
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [*unmatched, *matched, (None, [1.0, 0.0], 1)]
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched] + [
        (n, 3, 1, n == 1) for n, *_ in matched
    ]
    clusters_df = cluster_embeddings(with_clashing_columns(embeddings_df))
    assert_same_rows(clusters_df, [*expected, (None, 0, None, False)])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(cluster_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, []))) == []
    )
