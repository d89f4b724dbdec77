"""Tests that the pivot-based similarity join finds the same pairs as a brute-force comparison."""

import numpy as np

from funnelmill.llm.queries import duplicate_embeddings
from funnelmill.llm.similar_vectors import assign_cells, find_similar_vector_groups
from funnelmill.llm.statements import DUPLICATE_EMBEDDINGS_SQL
from tests.llm.support import find_component_min_ids, run_sql
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_pairs_across_cells_and_blocks_are_counted_once(spark):
    rng = np.random.default_rng(4)
    cluster = [1, 2, 3, 4] + rng.normal(0, 0.5, (300, 4))
    background = rng.normal(size=(900, 4))
    points = rng.permutation(
        np.vstack([background, cluster, cluster[:3].repeat(20, 0), 2 * cluster[:9]])
    )
    labels = rng.integers(2, size=len(points))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(points), dtype=bool)
    )
    component_ids = find_component_min_ids(
        range(len(points)), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_df(
        spark, VECTORS_SCHEMA, zip(component_ids, points.tolist(), labels.tolist())
    )
    expected = [
        (id, adjacency[id].sum(), component_id, id == component_id)
        for id, component_id in component_ids.items()
    ]
    assert_same_rows(find_similar_vector_groups(vectors_df, cell_vectors=16), expected)


def test_invalid_or_unlabeled_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 1.0], None),
        ([1.0, 1.0], None),
        ([1.0, 1.0, 0.0], 1),
    ]
    rows = [(id, *row, "x") for id, row in enumerate(singletons)]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        (21, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA + ", id string", rows)
    expected = [(id, 0, id, True) for id in range(len(singletons))] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert_same_rows(find_similar_vector_groups(vectors_df), expected)
    assert find_similar_vector_groups(vectors_df.limit(0), label_column=None).isEmpty()


def test_points_far_from_cell_boundaries_are_not_replicated():
    points = np.eye(8).repeat(50, 0) + np.random.default_rng(5).normal(
        0, 0.05, (400, 8)
    )
    primary_cells, replicas = assign_cells(points, np.eye(8), 0.2)
    assert primary_cells.tolist() == np.arange(8).repeat(50).tolist()
    assert not replicas.any()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        duplicate_embeddings(spark, sample_dir),
        run_sql(DUPLICATE_EMBEDDINGS_SQL, sample_dir),
    )
