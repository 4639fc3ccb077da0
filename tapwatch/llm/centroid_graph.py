"""In-memory part of an inverted vector index: balanced cluster centroids and a k-NN graph for searching them."""

import math
from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 24
_BEAM_WIDTH = 16
_ENTRIES_PER_ROOT = 4
_MIN_DISTANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-4
_BISECT_ITERATIONS = 6
_LLOYD_ITERATIONS = 4
MAX_CELLS_PER_BATCH = 1 << 21


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``points`` and ``others``."""
    sq_norms = (points * points).sum(axis=1)
    other_sq_norms = (others * others).sum(axis=1)
    return np.maximum(sq_norms[:, None] + other_sq_norms - 2 * points @ others.T, 0)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(MAX_CELLS_PER_BATCH // len(centroids), 1)
    indices, distances = [], []
    for start in range(0, len(points), batch_size):
        batch_distances = squared_distances(
            points[start : start + batch_size], centroids
        )
        top_k = np.argpartition(batch_distances, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k,
            np.take_along_axis(batch_distances, top_k, 1).argsort(
                axis=1, kind="stable"
            ),
            1,
        )
        indices.append(top_k)
        distances.append(np.take_along_axis(batch_distances, top_k, 1))
    return np.concatenate(indices), np.concatenate(distances)


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids with roughly equal cluster sizes.

    Recursive bisection yields equal-sized clusters and gives nearby centroids nearby indices. A few
    Lloyd iterations then move each centroid to the mean of the points nearest to it.
    """
    centroids = np.array(_bisect(points, num_clusters, np.random.default_rng(seed)))
    for _ in range(_LLOYD_ITERATIONS):
        assignments = find_nearest_centroids(points, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None].astype(sums.dtype)
    return centroids


def _bisect(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1], points.dtype)
    for _ in range(_BISECT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, num_clusters // 2, rng) + _bisect(
        right, num_clusters - num_clusters // 2, rng
    )


def _rowwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise Euclidean distances, computed from differences to stay accurate for near-duplicates."""
    return np.linalg.norm(points - others, axis=1).astype(np.float64)


def _select_entry_points(
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entry points chosen by farthest-point sampling, plus each centroid's nearest one and its distance."""
    entries = []
    nearest_entry = np.zeros(len(centroids), np.int64)
    min_distances = np.full(len(centroids), np.inf)
    while (
        len(entries) < _ENTRIES_PER_ROOT * math.sqrt(len(centroids))
        and min_distances.max() > 0
    ):
        entries.append(min_distances.argmax())
        distances = _rowwise_distances(centroids, centroids[entries[-1]])
        nearest_entry[distances < min_distances] = len(entries) - 1
        min_distances = np.minimum(min_distances, distances)
    return np.array(entries), nearest_entry, min_distances


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph over centroids, with search entry points (``entries``) spread across the whole graph.

    Each centroid also has an incoming edge from its nearest entry point. ``anchors`` holds that entry
    point's index in ``entries``, and ``spans`` holds the edge length.
    """

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray
    anchors: np.ndarray
    spans: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph for the given centroids."""
        return cls(
            centroids,
            find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0],
            *_select_entry_points(centroids)
        )

    def ratios(self, query: np.ndarray) -> np.ndarray:
        """Return, for each centroid, the minimum ``ratio`` that puts it within the ``search`` radius."""
        distances = _rowwise_distances(self.centroids, query)
        return distances / max(distances.min(), _MIN_DISTANCE)

    def search(
        self, query: np.ndarray, ratio: float, cluster_sizes: np.ndarray, min_rows: int
    ) -> np.ndarray:
        """Return the indices of all centroids within ``ratio`` times the distance to the nearest one.

        Further centroids are added, nearest first, until their ``cluster_sizes`` total at least ``min_rows``.
        The beam search expands every selected centroid and the next few closest. When the frontier is empty,
        it follows every entry point edge that the triangle inequality cannot prune, so the result is exact.
        """
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        visited = np.empty(0, np.int64)
        distances = np.empty(0)
        frontier = self.entries
        lower_bounds = (
            _rowwise_distances(self.centroids[frontier], query)[self.anchors]
            * (1 - _ROUNDING_TOLERANCE)
            - self.spans
        )
        while len(frontier):
            is_visited[frontier] = True
            visited = np.concatenate([visited, frontier])
            distances = np.concatenate(
                [distances, _rowwise_distances(self.centroids[frontier], query)]
            )
            order = distances.argsort(kind="stable")
            visited = visited[order]
            distances = distances[order]
            min_clusters = (
                np.searchsorted(np.cumsum(cluster_sizes[visited]), min_rows) + 1
            )
            radius = ratio * max(distances[0], _MIN_DISTANCE)
            num_selected = max(
                np.searchsorted(distances, radius, "right"), min_clusters
            )
            beam = visited[: max(num_selected, _BEAM_WIDTH)]
            candidates = np.unique(self.neighbours[beam[~is_expanded[beam]]])
            is_expanded[beam] = True
            frontier = candidates[~is_visited[candidates]]
            if not len(frontier):
                radius = (
                    max(radius, distances[min_clusters - 1])
                    if min_clusters <= len(visited)
                    else np.inf
                )
                frontier = np.flatnonzero(~is_visited & (lower_bounds <= radius))
        return visited[:num_selected]
