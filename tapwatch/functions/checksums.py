"""CRC-32 computation for data split across multiple rows."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

_BITS = np.arange(32, dtype=np.int64)


def crc32_contribution(checksum: str, bytes_after: str) -> Column:
    """Compute a chunk's contribution to the overall CRC-32, which is the XOR of all contributions.

    Each byte after the chunk applies the same linear map to its checksum. Repeatedly squaring the map
    advances over any number of bytes in logarithmic time.
    """

    @arrow_udf("bigint")
    def compute_contribution(checksums: pa.Array, byte_counts: pa.Array) -> pa.Array:
        values = checksums.to_numpy()
        remaining = byte_counts.to_numpy()
        linear_map = np.array(
            [zlib.crc32(b"\0", 1 << bit) ^ zlib.crc32(b"\0") for bit in range(32)]
        )
        while remaining.any():
            values = np.where(
                remaining & 1, _apply_linear_map(linear_map, values), values
            )
            linear_map = _apply_linear_map(linear_map, linear_map)
            remaining = remaining >> 1
        return pa.array(values)

    return compute_contribution(expr(checksum), expr(bytes_after))


def _apply_linear_map(basis_images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a GF(2) linear map, defined by the image of each bit, to 32-bit values."""
    return np.bitwise_xor.reduce((values[:, None] >> _BITS & 1) * basis_images, axis=1)
