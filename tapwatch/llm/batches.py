"""Helpers for processing Arrow batches in Python, in chunks small enough to fit in executor memory."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Columns = dict[str, Any]
_SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split a batch into slices of about ``target_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
        if start < end
    ]


def map_texts(texts: Column, func: Callable[[str], Any], return_type: str) -> Column:
    """Apply ``func`` to each text, returning a column of ``return_type``. Nulls are passed as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch):
                yield pa.array(
                    [func(text or "") for text in batch[chunk].to_pylist()], arrow_type
                )

    return arrow_udf(apply, return_type)(texts.cast("string"))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. It yields its output as dictionaries of columns."""
    return _map_in_arrow(
        df,
        lambda batches: (
            output for batch in batches if len(batch) for output in func(batch)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``applyInArrow``, but ``func`` receives many complete groups at once, along with their row offsets.

    This avoids a round trip for each of millions of tiny groups. Keys must be numeric and non-null,
    and the caller must bound the group size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, keys):
            yield from func(batch, _group_bounds(batch, keys))

    return _map_in_arrow(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by), apply, schema
    )


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(output, schema=arrow_schema) for output in func(batches)
        ),
        schema,
    )


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = int(_group_bounds(batch, keys)[-2])
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Convert equal-length binary values to a matrix with one row per value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    name = temp_column_name()
    temp_df = df.withColumn(name, struct_column)
    return temp_df.withColumns(
        {field: temp_df[name][field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)
