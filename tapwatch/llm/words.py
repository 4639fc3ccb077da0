"""Vectorised 64-bit word hashing for batches of texts, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tapwatch.llm.batches import lengths_to_offsets, ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Word hashes, with the byte offset of each text and word in ``data`` (the concatenated, newline-prefixed texts)."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


def hash_words(texts: pa.Array, *, fold_case: bool = False) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word. ``fold_case`` lowercases ASCII letters first."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b"\n".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(joined.lower() if fold_case else joined, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte chunks. Shift the last chunk to discard any bytes past the end of the word.
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[
        np.repeat(starts - 8 * chunk_offsets[:-1], chunk_counts)
        + 8 * np.arange(chunk_offsets[-1])
    ]
    chunks[chunk_offsets[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
    hashes = hash_sequences(chunks, chunk_counts) + lengths.astype(np.uint64)
    return HashedWords(
        data,
        lengths_to_offsets(np.array([len(text) + 1 for text in encoded])) + 1,
        starts,
        hashes,
    )


def hash_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each consecutive segment of ``values``. All ``lengths`` must be positive."""
    positions = ranges(np.ones_like(lengths), lengths).astype(np.uint64)
    return splitmix64_mix(
        np.add.reduceat(
            splitmix64_mix(values + positions * GOLDEN_RATIO),
            lengths_to_offsets(lengths)[:-1],
        )
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
