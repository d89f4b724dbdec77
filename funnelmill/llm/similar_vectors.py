"""Near-duplicate embedding detection using an exact range join on unit vectors.

For unit vectors, cosine similarity of at least ``t`` is equivalent to a distance of at most ``sqrt(2 - 2t)``.
Pivots sampled from the data partition each label's vectors into Voronoi cells. Each vector is assigned to the
cell of its nearest pivot and replicated to other cells where the triangle inequality cannot rule out a match.
Cells are joined independently, large ones in blocks, and emit a neighbour count and one edge per vector
instead of all matching pairs.

The join never misses a match, so its cost depends on the data: clustered vectors are replicated to few cells,
while uniformly distributed high-dimensional vectors are replicated to a large fraction of them.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    ifnull,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from funnelmill.llm.frames import (
    group_block_pairs,
    find_rows_with_duplicate_keys,
    deduplicate_by_id,
)
from funnelmill.operators.components import find_component_roots
from funnelmill.operators.joins import join_salted
from funnelmill.sources.scratch import materialize

# Approximate pivot limit per label. Beyond it, cells grow and are split into more blocks.
MAX_PIVOTS = 1024

# Tolerance added to every bound, so rounding errors can only cause extra replication.
_EPSILON = 1e-6


def find_similar_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    cell_vectors: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group similar vectors and return one row per integer id with ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension match if their double-precision cosine similarity is at least
    ``threshold``. Without a ``label_column``, labels are ignored. ``n_links`` counts a vector's direct neighbours.
    Each connected component is identified by its minimum id, which is the row marked as kept. ``cell_vectors``
    is the target cell size and only affects performance.

    A vector has no matches if its label is null, or if it is null, empty, zero, or contains a null or non-finite
    value. Rows with a null id are dropped, duplicate ids keep their minimum row, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must lie between -1 and 1.")
    label = col(label_column) if label_column else lit(0)
    renamed_df = vectors.select(
        col(id_column).cast("bigint"), label, vector_column
    ).toDF("id", "label", "vector")
    deduplicated_df = deduplicate_by_id(renamed_df, "id", "label", "vector")
    valid_df = deduplicated_df.filter(
        isnotnull("label") & _is_finite_nonzero(col("vector"))
    )

    distinct_df = valid_df.groupBy("label", "vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    points = materialize(distinct_df)
    edges = materialize(
        _compare_within_cells(
            _replicate_to_cells(points, threshold, cell_vectors),
            threshold,
            2 * cell_vectors,
        )
    )
    neighbour_counts = edges.groupBy("id").agg(F.sum("partners").alias("partners"))
    roots = find_component_roots(edges, "id", "root").toDF("id", "root")
    result_columns = (col("copies") - 1 + zeroifnull("partners")).alias(
        "n_links"
    ), ifnull("root", "id").alias("root")
    joined_df = points.join(neighbour_counts, "id", "left").join(roots, "id", "left")
    matched_df = materialize(
        joined_df.select("label", "vector", "copies", *result_columns).filter(
            "n_links > 0"
        )
    )

    key_counts = matched_df.select("label", "vector", col("copies").alias("count"))
    component_id = ifnull("root", "id")
    members = join_salted(valid_df, matched_df, key_counts).select(
        "id", "n_links", "root"
    )
    return deduplicated_df.join(members, "id", "left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to avoid overflow and underflow when squared."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.sqrt(
        np.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
    )
    return products


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * _cosine_similarities(left, right), 0))


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's primary cell and a mask of the other cells it must be replicated to.

    If a neighbour within ``radius`` belongs to another cell, that cell's pivot is at most two radii farther away
    than the nearest pivot, and the boundary between the two cells is within one radius. Replication between
    any two cells goes in only one direction, so no pair is compared twice.
    """
    distances = _distances(points, pivots)
    primary_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    in_range = distances <= min_distances + 2 * radius + _EPSILON
    near_boundary = (
        distances**2 - min_distances**2
        <= 2 * radius * _distances(pivots, pivots)[primary_cells] + _EPSILON
    )
    cell_offsets = np.arange(len(pivots)) - primary_cells[:, None]
    direction_mask = (cell_offsets != 0) & (
        (cell_offsets > 0) == (cell_offsets % 2 == 1)
    )
    return primary_cells, in_range & near_boundary & direction_mask


def _replicate_to_cells(
    points: DataFrame, threshold: float, cell_vectors: int
) -> DataFrame:
    """Return one row per point and assigned ``cell`` in its ``space``. ``resident`` marks the primary cell."""
    with_dimensions_df = points.withColumn("dimensions", size("vector"))
    spaces = materialize(
        find_rows_with_duplicate_keys(
            with_dimensions_df, ["label", "dimensions"], F.min("id").alias("space")
        )
    )
    num_slices = ceil(col("count") / (2 * cell_vectors))
    sampling_interval = greatest(lit(cell_vectors), ceil(col("count") / MAX_PIVOTS))
    sliced_df = spaces.select(
        "space",
        pmod(xxhash64("id"), num_slices).alias("slice"),
        "id",
        "copies",
        "vector",
    )
    sampled_df = materialize(
        spaces.filter(pmod(xxhash64("id", lit("pivot")), sampling_interval) == 0)
    )
    pivots = sampled_df.select(
        "space",
        explode(sequence(lit(0), num_slices - 1)).alias("slice"),
        "id",
        "vector",
    )

    def add_cell_assignments(points: pa.Table, pivots: pa.Table) -> pa.Table:
        cells = [[0]] * len(points)
        if len(points) and len(pivots):
            matrices = _to_scaled_matrix(points["vector"]), _to_scaled_matrix(
                pivots.sort_by("id")["vector"]
            )
            primary_cells, replica_masks = assign_cells(
                *matrices, sqrt(2 - 2 * threshold)
            )
            cells = [
                np.append(cell, np.flatnonzero(mask))
                for cell, mask in zip(primary_cells, replica_masks)
            ]
        return points.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    schema = sliced_df.withColumn("cells", lit(None).cast("array<bigint>")).schema
    assigned_df = (
        sliced_df.groupBy("space", "slice")
        .cogroup(pivots.groupBy("space", "slice"))
        .applyInArrow(add_cell_assignments, schema)
    )
    replicated_df = materialize(assigned_df).select(
        "space", "id", "copies", "vector", posexplode("cells").alias("stop", "cell")
    )
    return replicated_df.withColumn("resident", col("stop") == 0).drop("stop")


def _compare_within_cells(
    replicated_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each matched point's neighbour count and minimum reachable id within each block pair."""

    def compare_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, blocks = (
            table[name].to_numpy() for name in ("id", "copies", "block")
        )
        low = table["low"][0].as_py()
        high = table["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        points = _to_scaled_matrix(table["vector"])
        is_similar = _cosine_similarities(points[left], points[right]) >= threshold
        if low == high:
            is_similar = np.triu(is_similar, 1)
        neighbour_counts = np.zeros(len(ids), np.int64)
        neighbour_counts[left] += is_similar @ copies[right]
        neighbour_counts[right] += copies[left] @ is_similar
        roots = np.arange(len(ids))
        for row in np.flatnonzero(is_similar.any(axis=1)):
            connected_roots = np.append(roots[right[is_similar[row]]], roots[left[row]])
            if connected_roots.min() < connected_roots.max():
                roots[np.isin(roots, connected_roots)] = connected_roots.min()
        return pa.table(
            {"id": ids, "partners": neighbour_counts, "root": ids[roots]}
        ).filter(neighbour_counts > 0)

    block_pairs = group_block_pairs(
        replicated_df, ["space", "cell"], col("resident"), lit(1 / block_size)
    )
    return block_pairs.applyInArrow(
        compare_block_pair, "id bigint, partners bigint, root bigint"
    )
