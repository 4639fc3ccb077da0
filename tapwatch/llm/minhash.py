"""MinHash near-duplicate detection with sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

Documents whose signatures match on an LSH band become candidate pairs. Their signatures are compared
one batch at a time, and a pair is pruned once its posterior probability of reaching the threshold is
negligible. The remaining pairs are verified against their full shingle sets.

Candidates are processed in two passes, so that a large cluster of near duplicates takes linear work.
The first pass checks one likely match per document, which connects nearly all of such a cluster. The
second checks every candidate pair that the first left unconnected.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    numbers,
    lengths_to_offsets,
    temp_column_name,
    slice_by_bytes,
    binary_to_matrix,
)
from tapwatch.llm.components import connected_components, find_forest_roots
from tapwatch.llm.tiles import (
    TILE_KEYS,
    TILE_ORDER,
    TILE_SCHEMA,
    iter_tile_pairs,
    assign_tiles,
)
from tapwatch.llm.words import GOLDEN_RATIO, hash_sequences, hash_words, splitmix64_mix
from tapwatch.operators.relational import null_safe_join
from tapwatch.session import stage, stage_result

_SHINGLES_PER_SIGNATURE = 500


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability at most ``miss_probability``, and
    is pruned with about the same probability. More similar pairs are missed far less often.
    ``block_shingles`` only controls how much of a bucket a single task holds.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    miss_probability: float = 1e-5
    band_size: int = 5
    batch_size: int = 32
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold must lie between 0 and 100, and the miss probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_probability``."""
        collision_probability = (self.threshold_percent / 100) ** self.band_size
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    @property
    def batches(self) -> int:
        """The length of a signature, in batches."""
        return math.ceil(self.bands * self.band_size / self.batch_size)

    def are_similar(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, given the intersection and set sizes."""
        return 100 * intersection_size >= self.threshold_percent * (
            left_size + right_size - intersection_size
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold t is the probability that Binomial(n + 1, t) is at most m.
        """
        threshold = self.threshold_percent / 100
        min_matches = []
        for batch in range(1, self.batches + 1):
            trials = batch * self.batch_size + 1
            posterior = accumulate(
                binomial_probability(trials, matches, threshold)
                for matches in range(trials)
            )
            min_matches.append(
                sum(mass < self.miss_probability / self.batches for mass in posterior)
            )
        return min_matches


def binomial_probability(trials: int, successes: int, probability: float) -> float:
    """Return the binomial probability mass function evaluated at ``successes``."""
    log_combinations = math.log(math.comb(trials, successes))
    return math.exp(
        log_combinations
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )


def group_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, lowercasing only A to Z. Text shorter than a shingle becomes a
    single shingle. Shingles are compared as 64-bit hashes. Documents are linked if the Jaccard similarity
    of their shingle sets meets the threshold, and the smallest id in each connected component is kept.

    Null or blank text has no shingles and no links. A row with a null id has no links and no component,
    and is kept. Duplicate rows get the same result. Different texts with the same id are linked.
    Long text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    return stage_result(docs.sparkSession, lambda: _assign_components(texts, settings))


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    duplicates = (
        group_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    row_number_col = temp_column_name()
    ranked = (
        docs.filter("doc_id IS NOT NULL")
        .join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
        .withColumn(
            row_number_col,
            row_number().over(
                Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
            ),
        )
    )
    return (
        ranked.filter(ranked[row_number_col] == 1)
        .drop(row_number_col)
        .union(docs.filter("doc_id IS NULL"))
    )


def _assign_components(texts: DataFrame, settings: MinHash) -> DataFrame:
    schema = "id long, n_shingles long, digest binary, signature binary"
    signatures = stage(
        map_batches(texts, partial(_compute_signatures, settings), schema)
    )
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    representatives = stage(
        valid_signatures.groupBy("digest", "n_shingles", "signature").agg(
            *aliased_columns(id="min(id)")
        )
    )
    forest, edges = _find_similarity_edges(representatives, texts, settings)
    roots = with_columns(
        representatives.join(forest, "id", "left"), root="coalesce(component, id)"
    ).select("digest", "root")
    conflicting_ids = (
        valid_signatures.groupBy("id")
        .agg(*aliased_columns(differ="min(xxhash64(digest)) < max(xxhash64(digest))"))
        .filter("differ")
    )
    if conflicting_ids.count():
        edges = edges.union(
            valid_signatures.join(conflicting_ids, "id", "left_semi")
            .join(roots, "digest")
            .select("id", "root")
        )
    components = connected_components(edges)
    components_by_digest = null_safe_join(
        roots, components.withColumnRenamed("id", "root"), ["root"], "left"
    )
    with_components = with_columns(
        null_safe_join(signatures, components_by_digest, ["digest"], "left"),
        component_id="IF(id IS NULL, NULL, coalesce(component, root, id))",
    )
    return with_components.selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
    )


def _find_similarity_edges(
    representatives: DataFrame, texts: DataFrame, settings: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the first-pass forest over distinct shingle sets, and the second-pass edges between its roots."""
    band_bytes = 2 * settings.band_size
    banded = with_columns(
        representatives, band=f"explode(sequence(0, {settings.bands - 1}))"
    ).selectExpr(
        "id",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        f"n_shingles + {_SHINGLES_PER_SIGNATURE} AS weight",
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(*aliased_columns(pivot="min(id)", size="count(*)"))
        .filter("size > 1")
        .drop("size")
    )
    members = stage(null_safe_join(banded, shared_buckets, ["bucket"]))
    # A document's most likely match is the most frequent pivot across its buckets.
    parent_ids = members.groupBy("id").agg(
        *aliased_columns(parent="mode(nullif(pivot, id), true)")
    )
    candidates = stage(
        parent_ids.join(representatives.select("id", "signature"), "id")
        .join(texts, "id")
        .distinct()
    )

    parents = candidates.selectExpr(
        "id AS parent", "signature AS parent_signature", "text AS parent_text"
    )
    edges = map_batches(
        null_safe_join(candidates, parents, ["parent"]),
        partial(_verify_parent_candidates, settings),
        "id long, peer long",
    )
    forest = find_forest_roots(
        stage(edges.groupBy("id").agg(*aliased_columns(parent="min(peer)")))
    )

    tiles = assign_tiles(
        _filter_unmerged_buckets(members.drop("pivot"), forest), settings.block_shingles
    )
    with_signatures = null_safe_join(
        tiles, candidates.select("id", "signature"), ["id"]
    )
    schema = f"{TILE_SCHEMA}, id long, component long, partners array<long>"
    filtered_candidates = map_groups(
        with_signatures,
        TILE_KEYS,
        partial(_filter_candidates, settings),
        schema,
        TILE_ORDER,
    )
    with_texts = null_safe_join(
        filtered_candidates, candidates.select("id", "text"), ["id"]
    )
    return forest, map_groups(
        with_texts,
        TILE_KEYS,
        partial(_verify_candidates, settings),
        "id long, peer long",
    )


def _filter_unmerged_buckets(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Keep members of buckets spanning multiple components, marking each bucket's largest by weight as ``settled``."""
    with_components = with_columns(
        members.join(forest, "id", "left"), component="coalesce(component, id)"
    )
    bucket_weights = (
        with_components.groupBy("bucket", "component")
        .agg(*aliased_columns(load="sum(weight)"))
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                heaviest="max(struct(load, component)).component",
                total="sum(load)",
                open="sum(load) - max(load)",
            )
        )
    )
    return with_columns(
        null_safe_join(with_components, bucket_weights.filter("open > 0"), ["bucket"]),
        settled="component = heaviest",
    ).drop("heaviest")


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words."""
    words = hash_words(texts, fold_case=True)
    count = max(len(words.hashes) - shingle_size + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN_RATIO + words.hashes[offset : offset + count]
    shingles = splitmix64_mix(shingles)
    sets = []
    for start, end in pairwise(
        np.searchsorted(words.starts, words.text_starts).tolist()
    ):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        elif end > start:
            sets.append(
                hash_sequences(words.hashes[start:end], np.array([end - start]))
            )
        else:
            sets.append(shingles[:0])
    return sets


def _compute_signatures(settings: MinHash, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compute each text's shingle count, shingle set digest and MinHash signature (16 bits per hash)."""
    n_hashes = settings.batches * settings.batch_size
    multipliers = np.random.default_rng(settings.seed).integers(
        0, 1 << 32, n_hashes, np.uint32
    ) | np.uint32(1)
    for chunk in slice_by_bytes(batch["text"]):
        sets = shingle_sets(batch["text"][chunk], settings.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        values, starts = (
            np.concatenate(sets).astype(np.uint32) | np.uint32(1),
            lengths_to_offsets(sizes)[:-1][sizes > 0],
        )
        min_hashes = np.zeros((len(sets), n_hashes), np.uint64)
        min_hashes[sizes > 0] = np.transpose(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        yield {
            "id": batch["id"][chunk],
            "n_shingles": sizes,
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "signature": [
                row.tobytes() for row in splitmix64_mix(min_hashes).astype(np.uint16)
            ],
        }


def filter_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose cumulative hash matches meet ``min_matches`` after every signature batch."""
    matches = np.zeros(len(left), np.int64)
    for hashes, threshold in zip(
        np.split(signatures, len(min_matches), axis=1), min_matches
    ):
        matches += (hashes[left] == hashes[right]).sum(axis=1)
        meets_threshold = matches >= threshold
        left = left[meets_threshold]
        right = right[meets_threshold]
        matches = matches[meets_threshold]
    return left, right


def _verify_parent_candidates(
    settings: MinHash, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit an edge for each document that is a near duplicate of its candidate parent."""
    signatures = np.concatenate(
        [
            binary_to_matrix(batch[name], np.uint16)
            for name in ("signature", "parent_signature")
        ]
    )
    rows = np.arange(len(batch))
    candidates = batch.take(
        filter_candidate_pairs(
            signatures, rows, rows + len(batch), settings.least_matches()
        )[0]
    )
    for chunk in slice_by_bytes(candidates["text"]):
        sets = (
            shingle_sets(candidates[name][chunk], settings.shingle_words)
            for name in ("text", "parent_text")
        )
        sizes = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
            )
            for left, right in zip(*sets)
        ]
        verified = candidates[chunk].filter(settings.are_similar(*np.transpose(sizes)))
        yield {"id": verified["id"], "peer": verified["parent"]}


def _filter_candidates(
    settings: MinHash, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Emit the tile members whose pairs pass signature pruning, listing each pair under only one of its members."""
    ids, bands, components = numbers(batch, "id", "band", "component")
    signatures = binary_to_matrix(batch["signature"], np.uint16)
    min_matches = settings.least_matches()
    banded = (
        signatures[:, : settings.bands * settings.band_size].astype(np.uint64).ravel()
    )
    band_keys = hash_sequences(
        banded, np.full(len(batch) * settings.bands, settings.band_size)
    ).reshape(len(batch), -1)
    members = batch.select([*TILE_KEYS, "id", "component"])

    def build_output(
        rows: np.ndarray, counts: np.ndarray, partners: np.ndarray
    ) -> Columns:
        partner_lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), partners)
        return dict(
            zip(members.column_names, members.take(rows).columns),
            partners=partner_lists,
        )

    is_left, is_right = np.zeros((2, len(batch)), bool)
    for left, right in iter_tile_pairs(batch, bounds):
        is_cross_component = components[left] != components[right]
        left, right = filter_candidate_pairs(
            signatures, left[is_cross_component], right[is_cross_component], min_matches
        )
        # A pair that shares several bands is verified only in the first of them.
        is_first_band = (band_keys[left] == band_keys[right]).argmax(axis=1) == bands[
            left
        ]
        left = left[is_first_band]
        right = right[is_first_band]
        is_left[left], is_right[right] = True, True
        yield build_output(*np.unique(left, return_counts=True), ids[right])
    right_only = np.flatnonzero(is_right & ~is_left)
    yield build_output(right_only, np.zeros_like(right_only), ids[:0])


def _verify_candidates(
    settings: MinHash, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    edges = [
        edge
        for start, end in pairwise(bounds)
        for edge in _find_spanning_edges(batch[start:end], settings)
    ]
    yield {"id": [src for src, _ in edges], "peer": [dst for _, dst in edges]}


def _find_spanning_edges(
    tile: pa.RecordBatch, settings: MinHash
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs against full shingle sets and yield spanning edges between component roots."""
    ids, components = numbers(tile, "id", "component")
    texts = tile["text"]
    sets = [
        shingles
        for chunk in slice_by_bytes(texts)
        for shingles in shingle_sets(texts[chunk], settings.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets, in_current_set = np.split(
        shingle_ids, lengths_to_offsets(sizes)[1:-1]
    ), np.zeros(len(vocabulary), bool)
    for row, partners in enumerate(tile["partners"]):
        candidates = np.flatnonzero(
            np.isin(ids, partners.values.to_numpy())
            & (components != components[row])
            & (sizes > 0)
        )
        if not len(candidates):
            continue
        in_current_set[sets[row]] = True
        hits = in_current_set[
            np.concatenate([sets[candidate] for candidate in candidates])
        ]
        in_current_set[sets[row]] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1]
        )
        verified = candidates[
            settings.are_similar(intersection_sizes, sizes[row], sizes[candidates])
        ]
        matched_roots = np.unique(components[verified])
        yield from ((components[row], root) for root in matched_roots)
        components = np.where(
            np.isin(components, matched_roots), components[row], components
        )
