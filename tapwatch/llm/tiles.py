"""Pairwise comparison within buckets, with block partitioning to handle skew.

A bucket that is too large for one task is split into blocks, and each pair of blocks forms a *tile*.
Candidate pairs are generated in bounded batches within a task and are never materialised as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.llm.batches import numbers, ranges
from tapwatch.operators.relational import null_safe_join

TILE_KEYS = ["bucket", "low", "high"]
TILE_SCHEMA = "bucket long, low long, high long"
TILE_ORDER = ["block", "settled"]
_PAIRS_PER_BATCH = 100_000


def tile_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Replicate each member to every tile that needs it, adding ``block`` and the tile's ``low`` and ``high`` blocks.

    Expects the columns ``bucket``, ``id``, ``weight`` and a boolean ``settled``. Two settled members
    need not be compared, so the cost of a large settled group is proportional to the number of
    unsettled members in its bucket. Every other pair in a bucket is compared in exactly one tile.
    ``capacity`` is the target total weight of a block.
    """
    bucket_stats = members.groupBy("bucket").agg(
        *aliased_columns(
            size="count(*)", total="sum(weight)", open="sum(IF(settled, 0, weight))"
        )
    )
    return assign_tiles(
        null_safe_join(
            members,
            bucket_stats.filter("size > 1 AND open > 0").drop("size"),
            ["bucket"],
        ),
        capacity,
    )


def assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign tiles as in ``tile_buckets``, using precomputed ``total`` and ``open`` (unsettled) bucket weights."""
    with_block_counts = with_columns(
        members,
        open_blocks=f"ceil(open / {capacity})",
        settled_blocks=f"IF(total > {capacity}, ceil((total - open) / {capacity}), 0)",
    )
    with_block = with_columns(
        with_block_counts,
        block="""IF(settled AND settled_blocks > 0,
                    open_blocks + pmod(xxhash64(id), settled_blocks), pmod(xxhash64(id), open_blocks))""",
    )
    exploded = with_columns(
        with_block,
        other="explode(sequence(0L, open_blocks + IF(settled, 0, settled_blocks) - 1))",
    )
    tiled = with_columns(
        exploded, low="least(block, other)", high="greatest(block, other)"
    )
    return tiled.drop(
        "other", "open_blocks", "settled_blocks", "weight", "total", "open"
    )


def iter_tile_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in chunks. Rows must be sorted by ``TILE_ORDER`` within each tile."""
    block, low, high, settled = numbers(batch, "block", "low", "high", "settled")
    row_indices = np.arange(len(batch))
    tile_sizes = np.diff(tile_offsets)
    high_block_starts = np.repeat(
        tile_offsets[:-1] + np.add.reduceat(block == low, tile_offsets[:-1]), tile_sizes
    )
    candidate_starts = np.where(low == high, row_indices + 1, high_block_starts)
    pair_counts = np.where(
        (block == low) & ~settled,
        np.repeat(tile_offsets[1:], tile_sizes) - candidate_starts,
        0,
    )
    for chunk in np.split(
        row_indices,
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1,
    ):
        yield np.repeat(chunk, pair_counts[chunk]), ranges(
            candidate_starts[chunk], pair_counts[chunk]
        )
