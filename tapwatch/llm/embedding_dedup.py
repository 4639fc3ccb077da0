"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

Each hash table keys a vector by the signs of a few random projections. Only the sign-bit sketches
are shuffled to every table. A full vector is joined only to buckets that contain another sketch
within a small Hamming distance, where cosine similarity is computed exactly. Each bucket emits a
match count and one edge per vector rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    numbers,
    binary_to_matrix,
)
from tapwatch.llm.components import connected_components
from tapwatch.llm.minhash import binomial_probability
from tapwatch.llm.tiles import (
    TILE_KEYS,
    TILE_ORDER,
    TILE_SCHEMA,
    iter_tile_pairs,
    tile_buckets,
)
from tapwatch.llm.vectors import to_padded_matrix, normalise_rows, select_valid_vectors
from tapwatch.operators.relational import null_safe_join
from tapwatch.session import stage, stage_result

_MIN_BITS = 8
_FALSE_CANDIDATES_PER_BUCKET = 64


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH tables for vectors of up to ``width`` dimensions, each keyed by ``bits`` sign bits."""

    threshold: float
    miss_probability: float
    width: int
    bits: int
    seed: int

    @property
    def _flip_chance(self) -> float:
        """The probability that a random hyperplane separates two vectors exactly at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def count(self) -> int:
        """The number of hash tables needed to satisfy ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-((1 - self._flip_chance) ** self.bits))
        )

    def most_flips(self) -> int:
        """Return the maximum plausible Hamming distance between the sketches of two vectors at the threshold."""
        total_bits = self.count * self.bits
        tail_probs = accumulate(
            binomial_probability(total_bits, distance, self._flip_chance)
            for distance in range(total_bits, 0, -1)
        )
        return sum(tail_prob > self.miss_probability / 2 for tail_prob in tail_probs)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits, packed and padded to whole 64-bit words."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (self.width, self.count * self.bits)
        )
        signs = normalise_rows(vectors) @ planes > 0
        return np.packbits(np.pad(signs, [(0, 0), (0, -signs.shape[1] % 64)]), axis=1)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each hash table."""
        signs = np.unpackbits(sketches, axis=1, count=self.count * self.bits).reshape(
            -1, self.count, self.bits
        )
        return sum(signs[:, :, bit].astype(np.int64) << bit for bit in range(self.bits))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_probability: float = 1e-5,
    block_rows: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and they have the same
    value in the ``within`` column. There are no false positives, and a pair exactly at the threshold is
    missed with probability at most ``miss_probability``. The smallest id in each connected component is
    kept. Bucket keys get longer as the data grows, and hash tables are added to preserve recall.
    ``block_rows`` only controls how much of a bucket one task holds.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null in ``within``. Vectors of different dimensions are never linked. A row with a null id has no links
    and no component, and is kept. Rows that share an id are deduplicated to their greatest vector and
    all get its result. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    scoped = embeddings.select(
        "vec_id", "embedding", (col(within) if within else lit(0)).alias("scope")
    )

    def find_duplicates() -> DataFrame:
        valid_vectors = select_valid_vectors(
            scoped.filter("scope IS NOT NULL"), "scope"
        )
        vectors = stage(
            valid_vectors.selectExpr(
                "id", "vector", "xxhash64(scope, size(vector)) AS scope"
            )
        )
        distinct_vectors = stage(
            vectors.groupBy("scope", "vector").agg(
                *aliased_columns(id="min(id)", copies="count(*)")
            )
        )
        scope_stats = distinct_vectors.groupBy("scope").agg(
            *aliased_columns(size="count(*)", width="max(size(vector))")
        )
        max_scope_size, width = scope_stats.selectExpr(
            "coalesce(max(size), 1)", "coalesce(max(width), 1)"
        ).first()
        bits = max(
            _MIN_BITS,
            math.ceil(math.log2(max_scope_size / _FALSE_CANDIDATES_PER_BUCKET)),
        )
        edges = stage(
            _find_similarity_edges(
                distinct_vectors,
                HyperplaneLsh(threshold, miss_probability, width, bits, seed),
                block_rows,
            )
        )
        results = (
            distinct_vectors.join(
                edges.groupBy("id").agg(*aliased_columns(links="sum(links)")),
                "id",
                "left",
            )
            .join(connected_components(edges), "id", "left")
            .selectExpr(
                "scope",
                "vector",
                "copies - 1 + nvl(links, 0) AS links",
                "nvl(component, id) AS component",
            )
        )
        return null_safe_join(
            vectors, results.filter("links > 0"), ["scope", "vector"]
        ).select("id", "links", "component")

    duplicates = stage_result(embeddings.sparkSession, find_duplicates)
    return null_safe_join(
        scoped.selectExpr("bigint(vec_id) AS id"), duplicates, ["id"], "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(links, 0L) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame, tables: HyperplaneLsh, block_rows: int
) -> DataFrame:
    """Return, per tile and matched vector, its match count (``links``) and a ``peer`` that preserves connectivity."""
    schema = "id long, scope long, sketch binary, keys array<long>"
    hashed = stage(
        map_batches(distinct_vectors, partial(_hash_vectors, tables), schema)
    )
    entries = hashed.selectExpr(
        "id", "scope", "sketch", "posexplode(keys) AS (table_no, key)"
    )
    bucketed = with_columns(
        entries, bucket="xxhash64(scope, table_no, key)", weight="1", settled="false"
    ).drop("scope", "key")
    schema = f"{TILE_SCHEMA}, block long, table_no int, id long, sketch binary"
    candidates = map_groups(
        tile_buckets(bucketed, block_rows),
        TILE_KEYS,
        partial(_filter_candidates, tables),
        schema,
        TILE_ORDER,
    )
    with_vectors = null_safe_join(candidates, distinct_vectors.drop("scope"), ["id"])
    return map_groups(
        with_vectors,
        TILE_KEYS,
        partial(_verify_candidates, tables),
        "id long, peer long, links long",
        ["id"],
    )


def _hash_vectors(tables: HyperplaneLsh, batch: pa.RecordBatch) -> Iterator[Columns]:
    sketches = tables.sketch(to_padded_matrix(batch["vector"], tables.width))
    yield {
        "id": batch["id"],
        "scope": batch["scope"],
        "sketch": [row.tobytes() for row in sketches],
        "keys": list(tables.keys(sketches)),
    }


def _filter_candidates(
    tables: HyperplaneLsh, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Keep rows whose sketch is within the maximum Hamming distance of another sketch in the same tile."""
    words = binary_to_matrix(batch["sketch"], np.uint64).T.copy()
    max_hamming_distance = tables.most_flips()
    is_candidate = np.zeros(len(batch), bool)
    for left, right in iter_tile_pairs(batch, bounds):
        needs_check = ~(is_candidate[left] & is_candidate[right])
        left, right = left[needs_check], right[needs_check]
        is_close = (
            sum(
                np.bitwise_count(word[left] ^ word[right]).astype(np.int32)
                for word in words
            )
            <= max_hamming_distance
        )
        is_candidate[left[is_close]] = is_candidate[right[is_close]] = True
    yield dict(zip(batch.column_names, batch.filter(is_candidate).columns))


def _verify_candidates(
    tables: HyperplaneLsh, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    ids, copies, blocks, low_blocks, high_blocks, table_indices = numbers(
        batch, "id", "copies", "block", "low", "high", "table_no"
    )
    vectors = normalise_rows(to_padded_matrix(batch["vector"], tables.width))
    keys = tables.keys(binary_to_matrix(batch["sketch"], np.uint8))
    keys_by_table = np.ascontiguousarray(
        keys.T, np.min_scalar_type((1 << tables.bits) - 1)
    )
    link_counts = np.zeros_like(ids)
    peers = ids.copy()
    for start, end in pairwise(bounds):
        tile = slice(start, end)
        adjacency = np.triu(vectors[tile] @ vectors[tile].T >= tables.threshold, 1)
        if low_blocks[start] != high_blocks[start]:
            adjacency &= blocks[tile, None] != blocks[tile]
        # Count each pair only in the first hash table where it collides, to avoid double counting.
        for earlier_keys in keys_by_table[: table_indices[start], tile]:
            adjacency &= earlier_keys[:, None] != earlier_keys
        adjacency = adjacency | adjacency.T
        link_counts[tile], peers[tile] = (
            adjacency @ copies[tile],
            ids[tile][_label_components(adjacency)],
        )
    yield {
        "id": ids[link_counts > 0],
        "peer": peers[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its component."""
    roots = np.where(adjacency.any(axis=1), -1, np.arange(len(adjacency)))
    for root in np.flatnonzero(roots < 0):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
