"""Approximate nearest-neighbour search between two large sets of vectors.

The reference points are partitioned into small cells around pivots, which are indexed in a tree. Each
query runs a fixed-width beam search down the tree and probes only the cells it reaches, so its
cost is nearly independent of the number of points.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, count, explode_outer

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.vectors import to_matrix
from tapwatch.operators.relational import create_local_df
from tapwatch.session import broadcast, checkpoint

_POINTS_PER_CELL = 64
# Pivots are broadcast, so their number is capped. Beyond the cap, cells grow larger instead.
_MAX_CELLS = 1 << 19
_FAN_OUT = 32
_POINT_BEAM_WIDTH = 4
PROBES = 8
# Target number of vectors per side compared in one task. Larger cells are split into blocks.
BLOCK_SIZE = 20_000
_DISTANCE_BATCH_SIZE = 4_000_000
_TREE_SEARCH_BATCH_SIZE = 256


class PivotTree:
    """Search tree over distinct, randomly ordered pivots.

    Each level is a longer prefix of the pivots, each attached to its nearest pivot in the level above.
    """

    def __init__(self, pivots: np.ndarray):
        self._pivots = pivots
        self._levels = []
        level_size = 1
        while level_size < len(pivots):
            parents = np.concatenate(
                [
                    np.arange(level_size),
                    self.descend(
                        pivots[level_size : level_size * _FAN_OUT], _POINT_BEAM_WIDTH, 1
                    )[1],
                ]
            )
            children = parents.argsort(kind="stable")
            self._levels.append(
                (
                    children,
                    np.searchsorted(parents[children], np.arange(level_size + 1)),
                )
            )
            level_size = len(parents)

    def descend(
        self, vectors: np.ndarray, beam_width: int, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search up to ``top_k`` nearby pivots per vector. Return sorted vector indices and their pivot indices."""
        matches = []
        for batch_start in range(0, len(vectors), _TREE_SEARCH_BATCH_SIZE):
            rows = np.arange(
                batch_start, min(batch_start + _TREE_SEARCH_BATCH_SIZE, len(vectors))
            )
            nodes = ranks = np.zeros_like(rows)
            for children, offsets in self._levels:
                child_counts = offsets[nodes + 1] - offsets[nodes]
                nodes = children[
                    np.arange(child_counts.sum())
                    + np.repeat(
                        offsets[nodes + 1] - child_counts.cumsum(), child_counts
                    )
                ]
                rows = np.repeat(rows, child_counts)
                deltas = vectors[rows] - self._pivots[nodes]
                nodes = nodes[np.lexsort([np.einsum("ij,ij->i", deltas, deltas), rows])]
                ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
                rows = rows[ranks < beam_width]
                nodes = nodes[ranks < beam_width]
                ranks = ranks[ranks < beam_width]
            matches.append([rows[ranks < top_k], nodes[ranks < top_k]])
        return tuple(np.concatenate(matches, axis=1))


def assign_cells(
    queries: DataFrame, points: DataFrame, probes: int = PROBES
) -> tuple[DataFrame, DataFrame]:
    """Add ``cell`` to queries and points, with one query row per probed cell. ``points`` must not be empty."""
    point_count = points.count()
    cell_count = min(math.ceil(point_count / _POINTS_PER_CELL), _MAX_CELLS)
    # Pivots sampled from the points follow their density, which keeps cell sizes balanced.
    sampled_df = with_columns(
        points, draw="xxhash64(vector) / pow(2, 64) + 0.5"
    ).filter(f"draw <= {(2 * cell_count + 64) / point_count}")
    pivots = sampled_df.orderBy("draw").limit(cell_count).toArrow()["vector"]
    dimension = len(pivots[0])
    tree = broadcast(points.sparkSession, PivotTree(to_matrix(pivots, dimension)))

    def with_cells(df: DataFrame, beam_width: int, top_k: int) -> DataFrame:
        @arrow_udf("array<bigint>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            vector_indices, cell_ids = tree.value.descend(
                to_matrix(vectors, dimension), beam_width, top_k
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(vector_indices, np.arange(len(vectors) + 1)), cell_ids
            )

        return checkpoint(
            df.withColumn("cell", explode_outer(find_nearest_cells("vector")))
        )

    # Beam search may miss a point's own pivot. Add each pivot to its own cell so that no cell is empty.
    pivots_df = create_local_df(
        points.sparkSession,
        enumerate(pivots.to_pylist()),
        {"cell": "bigint", "vector": "array<double>"},
    )
    assigned_points = with_cells(points, _POINT_BEAM_WIDTH, 1).unionByName(
        points.join(F.broadcast(pivots_df), "vector")
    )
    return with_cells(queries, probes, probes), assigned_points


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    probes: int = PROBES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``point_id`` and exact ``distance`` of each query ``vector``'s approximate nearest neighbour.

    Increasing ``probes`` improves recall. Both inputs must be deduplicated on ``vector``. The result
    is empty if ``points`` is empty.
    """
    points = checkpoint(points)
    if points.isEmpty():
        return queries.limit(0).selectExpr("vector", "0L AS point_id", "0D AS distance")
    candidates = _search(*assign_cells(queries, points, probes), block_size)
    nearest_df = candidates.groupBy("vector").agg(
        *aliased_columns(best="min(struct(distance, point_id))")
    )
    return nearest_df.select("vector", "best.point_id", "best.distance")


def _search(probes: DataFrame, points: DataFrame, block_size: int) -> DataFrame:
    """For each probe, find the nearest point in every block of its cell."""
    probe_blocks, point_blocks = (
        df.groupBy("cell").agg(ceil(count("*") / block_size).alias(name))
        for df, name in ((probes, "probe_blocks"), (points, "point_blocks"))
    )
    block_counts = checkpoint(probe_blocks.join(point_blocks, "cell"))

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_exprs = {
            f"{side}_block": f"pmod(xxhash64(1, vector), {side}_blocks)",
            f"{other_side}_block": f"explode(sequence(0L, {other_side}_blocks - 1))",
        }
        return with_columns(
            df.join(F.broadcast(block_counts), "cell"), **block_exprs
        ).drop("probe_blocks", "point_blocks")

    group_keys = ("cell", "probe_block", "point_block")
    cogrouped = (
        assign_blocks(probes, "probe", "point")
        .groupBy(*group_keys)
        .cogroup(assign_blocks(points, "point", "probe").groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(
        _match_nearest_points,
        "vector array<double>, cell bigint, point_id bigint, distance double",
    )


def _match_nearest_points(probes: pa.Table, points: pa.Table) -> pa.Table:
    if not (len(probes) and len(points)):
        return pa.table({})
    dimension = len(probes["vector"][0])
    query_vectors = to_matrix(probes["vector"], dimension)
    point_vectors = to_matrix(points["vector"], dimension)
    nearest = _nearest_indices(query_vectors, point_vectors)
    return (
        probes.select(["vector", "cell"])
        .append_column("point_id", points["point_id"].take(nearest))
        .append_column(
            "distance",
            pa.array(np.linalg.norm(query_vectors - point_vectors[nearest], axis=1)),
        )
    )


def _nearest_indices(
    query_vectors: np.ndarray, point_vectors: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest point for each query vector."""
    query_vectors, point_vectors = (
        query_vectors - point_vectors[0],
        point_vectors - point_vectors[0],
    )
    half_squared_norms = np.einsum("ij,ij->i", point_vectors, point_vectors) / 2
    batches = np.array_split(
        query_vectors,
        len(query_vectors) * len(point_vectors) // _DISTANCE_BATCH_SIZE + 1,
    )
    return np.concatenate(
        [
            (half_squared_norms - batch @ point_vectors.T).argmin(axis=1)
            for batch in batches
        ]
    )
