"""Approximate maximum inner product search over balanced posting lists (based on SPANN; Chen et al., 2021).

Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated to several.
A query traverses an in-memory centroid graph and scans only the lists whose centroid is within a given
ratio of the distance to the nearest centroid. That ratio is calibrated against brute-force search.

Clustering requires a distance metric. Adding one dimension gives all vectors the same norm, so the largest
inner product corresponds to the smallest distance (Bachrach et al., 2014). Scores use the original vectors.

Neighbouring lists form a *shard*. A vector or query is sent to a shard once for all of its lists there.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    numbers,
    lengths_to_offsets,
    ranges,
)
from tapwatch.llm.centroid_graph import (
    MAX_CELLS_PER_BATCH,
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from tapwatch.llm.vectors import to_padded_matrix, normalise_rows, select_valid_vectors
from tapwatch.session import broadcast, stage, stage_result

_PARTIAL_RESULT_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_LISTS_PER_SHARD = 32
_SAMPLES_PER_LIST = 8
_ROWS_PER_BATCH = 512
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for an index that returns ``k`` neighbours per query.

    Centroids are fitted on at most ``sample_rows`` vectors, which also caps the centroid count. Each vector is
    assigned to at most ``replicas`` lists, all within ``closure_ratio`` of its nearest-centroid distance. The
    search ratio is calibrated so that ``calibration_queries`` sampled vectors reach ``target_recall``.
    ``block_rows`` only controls the number of vectors, and of queries, per task.
    """

    k: int = 20
    list_rows: int = 32
    replicas: int = 8
    closure_ratio: float = 1.25
    target_recall: float = 0.97
    sample_rows: int = 65_536
    calibration_queries: int = 256
    block_rows: int = 8_192
    seed: int = 0


@dataclass(frozen=True)
class MetricSpace:
    """Transform of vectors and queries that reduces inner product search to Euclidean nearest-neighbour search."""

    width: int
    longest: float

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Scale indexed vectors into the unit ball and append a component that gives them unit norm."""
        scaled = to_padded_matrix(vectors, self.width) / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_component]).astype(np.float32)

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        """Normalise query vectors and append a zero component."""
        return np.pad(
            normalise_rows(to_padded_matrix(vectors, self.width)), [(0, 0), (0, 1)]
        ).astype(np.float32)


@dataclass(frozen=True)
class PostingIndex:
    """Approximate nearest-neighbour index over the valid rows of an embeddings table.

    Rows are excluded if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    Ties are broken by the smaller id, other columns are ignored, and empty input gives empty output.
    """

    settings: IndexSettings
    space: MetricSpace
    vectors: DataFrame
    postings: DataFrame
    graph: Broadcast
    home_sizes: np.ndarray
    ratio: float = 1.0

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PostingIndex":
        """Fit the centroids, assign vectors to posting lists, and calibrate the search ratio."""
        vectors = stage(select_valid_vectors(embeddings))
        norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
        count, width, max_norm = vectors.selectExpr(
            "count(*)", "max(size(vector))", f"max({norm_expr})"
        ).first()
        space = MetricSpace(width or 1, max_norm or 1.0)
        sample = space.points(
            _sample_vectors(vectors, count, settings.sample_rows, settings.seed)[
                "vector"
            ]
        )
        n_lists = max(
            min(count // settings.list_rows, len(sample) // _SAMPLES_PER_LIST), 1
        )
        centroids = (
            fit_balanced_centroids(sample, n_lists, settings.seed)
            if count
            else np.zeros((1, 2), np.float32)
        )
        graph = broadcast(vectors.sparkSession, CentroidGraph.over(centroids))

        # Identical vectors tie for every query, so only the first k + 1 need to be indexed.
        row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
        capped_vectors = (
            vectors.withColumn("place", row_number)
            .filter(f"place <= {settings.k + 1}")
            .drop("place")
        )
        postings = stage(
            map_batches(
                capped_vectors,
                partial(_assign_posting_lists, settings, space, graph),
                _routed_schema(vectors),
            )
        )
        home_sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in (
            postings.filter("array_contains(lists, home)")
            .groupBy("home")
            .count()
            .collect()
        ):
            home_sizes[list_id] = size
        index = cls(settings, space, vectors, postings, graph, home_sizes)
        query_sample = _sample_vectors(
            vectors, count, settings.calibration_queries, settings.seed + 1
        )
        return (
            replace(index, ratio=index._calibrated_ratio(query_sample))
            if len(centroids) > 1
            else index
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` neighbours.

        Queries use the embeddings schema and never match the row with their own id. Each query returns
        ``k`` rows, or all available rows if there are fewer.
        """
        return stage_result(
            queries.sparkSession, lambda: self._search(self._conform(queries))
        )

    def recall(
        self, queries: DataFrame, results: DataFrame, sample_rows: int = 1_000
    ) -> float:
        """Estimate the recall of ``results`` against brute-force search on a sample of the queries."""
        valid_queries = self._conform(queries)
        ground_truth = self._exact(
            _sample_vectors(
                valid_queries,
                valid_queries.count(),
                sample_rows,
                self.settings.seed + 2,
            )
        )
        joined = ground_truth.join(
            results.selectExpr("query_id", "vec_id", "1 AS hit"),
            ["query_id", "vec_id"],
            "left",
        )
        return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]

    def _conform(self, queries: DataFrame) -> DataFrame:
        """Truncate queries to the index width and drop invalid ones. Extra components would only multiply zeros."""
        return select_valid_vectors(
            queries.select(
                "vec_id", F.slice("embedding", 1, self.space.width).alias("embedding")
            )
        )

    def _search(self, queries: DataFrame) -> DataFrame:
        route = partial(
            _route_queries,
            self.settings.k,
            self.space,
            self.graph,
            self.home_sizes,
            self.ratio,
        )
        routed = stage(
            map_batches(queries.repartition("id"), route, _routed_schema(queries))
        )
        combined = (
            with_columns(routed, is_query="true")
            .unionByName(with_columns(self.postings, is_query="false"))
            .drop("home")
        )
        block_rows = self.settings.block_rows
        block_counts = combined.groupBy("shard").agg(
            *aliased_columns(
                asking=f"ceil(count_if(is_query) / {block_rows})",
                posted=f"ceil(count_if(NOT is_query) / {block_rows})",
            )
        )
        # Safe to broadcast: there are fewer shards than centroids. Cross each shard's query and vector blocks.
        with_counts = combined.join(
            F.broadcast(block_counts.filter("asking > 0 AND posted > 0")), "shard"
        )
        bucketed = with_columns(
            with_counts, own="pmod(xxhash64(id), IF(is_query, asking, posted))"
        )
        replicated = with_columns(
            bucketed, other="explode(sequence(0L, IF(is_query, posted, asking) - 1))"
        )
        tile_expr = "IF(is_query, own * posted + other, other * posted + own) AS tile"
        tiles = replicated.selectExpr(
            "shard", tile_expr, "is_query", "id", "vector", "lists"
        )
        scan = partial(_scan_posting_lists, self.settings.k, self.space.width)
        return self._merge(
            map_groups(
                tiles, ["shard", "tile"], scan, _PARTIAL_RESULT_SCHEMA, ["is_query"]
            )
        )

    def _exact(self, query_sample: pa.RecordBatch) -> DataFrame:
        """Find the exact neighbours of a bounded query sample by scoring it against every batch of vectors."""
        scan = partial(
            _scan_all,
            self.settings.k,
            query_sample["id"].to_numpy(),
            to_padded_matrix(query_sample["vector"], self.space.width),
        )
        return self._merge(map_batches(self.vectors, scan, _PARTIAL_RESULT_SCHEMA))

    def _merge(self, partial_results: DataFrame) -> DataFrame:
        return map_groups(
            partial_results,
            ["query_id"],
            partial(_rank_results, self.settings.k),
            _RESULT_SCHEMA,
        )

    def _calibrated_ratio(self, query_sample: pa.RecordBatch) -> float:
        """Return the search ratio needed to reach the target recall on the query sample."""
        ground_truth = F.broadcast(
            self._exact(query_sample).selectExpr("query_id", "vec_id AS id")
        )
        neighbour_lists = (
            self.postings.join(ground_truth, "id")
            .groupBy("query_id", "id")
            .agg(flatten(collect_list("lists")))
        )
        points = self.space.query_points(query_sample["vector"])
        ratios = dict(
            zip(query_sample["id"].to_pylist(), map(self.graph.value.ratios, points))
        )
        min_ratios = [
            ratios[query_id][list_ids].min()
            for query_id, _, list_ids in neighbour_lists.collect()
        ]
        return (
            max(
                float(
                    np.quantile(
                        min_ratios, self.settings.target_recall, method="higher"
                    )
                ),
                1.0,
            )
            + 1e-6
        )


def _sample_vectors(
    vectors: DataFrame, total_rows: int, max_rows: int, seed: int
) -> pa.RecordBatch:
    """Deterministically sample at most ``max_rows`` of the ``total_rows`` vectors."""
    hashed = with_columns(vectors, draw=f"xxhash64({seed}, id) / pow(2, 64) + 0.5")
    fraction = (max_rows + 5 * math.sqrt(max_rows) + 5) / max(total_rows, 1)
    table = (
        hashed.filter(col("draw") <= fraction)
        .orderBy("draw", "id")
        .limit(max_rows)
        .drop("draw")
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def _routed_schema(vectors: DataFrame) -> str:
    return f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, home int, shard int, lists array<int>"


def _group_by_shard(
    batch: pa.RecordBatch, list_ids: np.ndarray, counts: np.ndarray
) -> Columns:
    """Return one row per (vector, shard). ``list_ids`` concatenates each vector's posting list ids, nearest first."""
    rows = np.repeat(np.arange(len(batch)), counts)
    primary_lists = list_ids[lengths_to_offsets(counts)[:-1]]
    list_ids = list_ids[np.lexsort([list_ids, rows])]
    shards = list_ids // _LISTS_PER_SHARD
    starts = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(shards, prepend=-1) != 0)
    )
    return {
        "id": batch["id"].take(rows[starts]),
        "vector": batch["vector"].take(rows[starts]),
        "home": primary_lists[rows[starts]],
        "shard": shards[starts],
        "lists": pa.ListArray.from_arrays(
            np.append(starts, len(list_ids)), list_ids.astype(np.int32)
        ),
    }


def _assign_posting_lists(
    settings: IndexSettings, space: MetricSpace, graph: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Assign each vector to its posting lists.

    A centroid is skipped if its distance to an already selected centroid is less than half its distance to the vector.
    """
    centroids = graph.value.centroids
    for start in range(0, len(batch), _ROWS_PER_BATCH):
        chunk = batch[start : start + _ROWS_PER_BATCH]
        nearest, distances = find_nearest_centroids(
            space.points(chunk["vector"]), centroids, 2 * settings.replicas
        )
        selected = distances <= settings.closure_ratio**2 * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            centroid_distances = (
                (centroids[nearest[:, :rank]] - centroids[nearest[:, rank], None]) ** 2
            ).sum(axis=2)
            is_redundant = (
                selected[:, :rank] & (4 * centroid_distances < distances[:, rank, None])
            ).any(axis=1)
            selected[:, rank] &= ~is_redundant & (
                selected[:, :rank].sum(axis=1) < settings.replicas
            )
        yield _group_by_shard(chunk, nearest[selected], selected.sum(axis=1))


def _route_queries(
    k: int,
    space: MetricSpace,
    graph: Broadcast,
    home_sizes: np.ndarray,
    ratio: float,
    batch: pa.RecordBatch,
) -> Iterator[Columns]:
    for start in range(0, len(batch), _ROWS_PER_BATCH):
        chunk = batch[start : start + _ROWS_PER_BATCH]
        query_lists = [
            graph.value.search(point, ratio, home_sizes, k + 1)
            for point in space.query_points(chunk["vector"])
        ]
        yield _group_by_shard(
            chunk,
            np.concatenate(query_lists),
            np.array([len(list_ids) for list_ids in query_lists]),
        )


def _scan_posting_lists(
    k: int, width: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Score each query against the vectors in its posting lists, one tile at a time."""
    for start, end in pairwise(bounds):
        tile = batch[start:end]
        ids, is_query = numbers(tile, "id", "is_query")
        vectors = to_padded_matrix(tile["vector"], width)
        list_ids = tile["lists"].flatten().to_numpy()
        order = list_ids.argsort(kind="stable")
        rows = np.repeat(
            np.arange(len(tile)), tile["lists"].value_lengths().to_numpy()
        )[order]
        scanner = _TopKScanner(k, ids, vectors)
        for members in np.split(rows, np.flatnonzero(np.diff(list_ids[order])) + 1):
            scanner.compare(members[is_query[members]], members[~is_query[members]])
        yield scanner.answers()


def _scan_all(
    k: int, query_ids: np.ndarray, queries: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    ids = np.concatenate([query_ids, batch["id"].to_numpy()])
    scanner = _TopKScanner(
        k,
        ids,
        np.concatenate([queries, to_padded_matrix(batch["vector"], queries.shape[1])]),
    )
    scanner.compare(*np.split(np.arange(len(ids)), [len(query_ids)]))
    yield scanner.answers()


class _TopKScanner:
    """Accumulator of the top ``k`` hits for each query row of a matrix."""

    def __init__(self, k: int, ids: np.ndarray, vectors: np.ndarray):
        self._k = k
        self._ids = ids
        self._vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._rounding = 1e-12 * norms * norms.max()
        self._to_beat = np.full(len(ids), -np.inf)
        self._hits = [(ids[:0], ids[:0], norms[:0])]

    def compare(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Shortlist candidates with a matrix product, then rescore them, as its rounding depends on row position."""
        chunk_size = max(MAX_CELLS_PER_BATCH // 8 // max(len(candidates), 1), 1)
        for start in range(0, len(queries) if len(candidates) else 0, chunk_size):
            query_rows = queries[start : start + chunk_size]
            approx_scores = self._vectors[query_rows] @ self._vectors[candidates].T
            if len(candidates) > self._k:
                cutoff = np.partition(approx_scores, -self._k - 1, axis=1)[
                    :, -self._k - 1
                ]
                self._to_beat[query_rows] = np.maximum(
                    self._to_beat[query_rows], cutoff
                )
            left, right = np.nonzero(
                approx_scores
                >= (self._to_beat[query_rows] - self._rounding[query_rows])[:, None]
            )
            left, right = query_rows[left], candidates[right]
            non_self_mask = self._ids[left] != self._ids[right]
            left = left[non_self_mask]
            right = right[non_self_mask]
            self._hits.append(
                _top_k_hits(
                    self._k,
                    self._ids[left],
                    self._ids[right],
                    self._scores(left, right),
                )
            )

    def _scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            np.arange(len(left)),
            len(left) * self._vectors.shape[1] // MAX_CELLS_PER_BATCH + 1,
        )
        return np.concatenate(
            [
                (self._vectors[left[idx]] * self._vectors[right[idx]]).sum(axis=1)
                for idx in chunks
            ]
        )

    def answers(self) -> Columns:
        """Return one row of top ``k`` ids and scores for each query with at least one hit."""
        query_ids, ids, scores = _top_k_hits(
            self._k, *map(np.concatenate, zip(*self._hits))
        )
        query_ids, counts = np.unique(query_ids, return_counts=True)
        to_list_array = partial(pa.ListArray.from_arrays, lengths_to_offsets(counts))
        return {
            "query_id": query_ids,
            "ids": to_list_array(ids),
            "scores": to_list_array(scores),
        }


def _top_k_hits(
    k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> Hits:
    """Return the top ``k`` distinct hits for each query, in rank order."""
    order = np.lexsort([ids, -scores, queries])
    is_first_occurrence = np.ones(len(order), bool)
    is_first_occurrence[1:] = (np.diff(queries[order]) != 0) | (
        np.diff(ids[order]) != 0
    )
    order = order[is_first_occurrence]
    order = order[_ranks_within_query(queries[order]) <= k]
    return queries[order], ids[order], scores[order]


def _ranks_within_query(queries: np.ndarray) -> np.ndarray:
    counts = np.unique(queries, return_counts=True)[1]
    return ranges(np.ones_like(counts), counts)


def _rank_results(k: int, batch: pa.RecordBatch, _: np.ndarray) -> Iterator[Columns]:
    query_ids = np.repeat(
        batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
    )
    query_ids, ids, scores = _top_k_hits(
        k,
        query_ids,
        batch["ids"].flatten().to_numpy(),
        batch["scores"].flatten().to_numpy(),
    )
    yield {
        "query_id": query_ids,
        "rank": _ranks_within_query(query_ids),
        "vec_id": ids,
        "score": scores,
    }
