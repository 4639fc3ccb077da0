"""``mapInArrow`` helpers for stateful byte parsing that cannot be written as column expressions."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 256
_SLICE_BYTES = 1 << 20


def iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting one slice at a time to avoid holding two copies of a batch in memory."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for offset in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(offset, rows_per_slice).to_pylist()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], output_schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition. Input and output are streamed; missing fields become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
    binary_columns = [field.name for field in arrow_schema if field.type == pa.binary()]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_row_dicts(batches)):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + sum(
                len(row.get(name) or b"") for name in binary_columns
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def map_sorted_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_column: str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each sorted group and add the group keys to its output. Groups are streamed, not materialised."""

    def process_groups(rows: Iterator[dict]) -> Iterator[dict]:
        for key, group in itertools.groupby(
            rows, lambda row: {name: row[name] for name in group_keys}
        ):
            yield from (key | row for row in func(group))

    sorted_df = df.repartition(*group_keys).sortWithinPartitions(
        *group_keys, sort_column
    )
    return map_partitions(
        sorted_df,
        process_groups,
        f"{', '.join(map(' '.join, df.select(*group_keys).dtypes))}, {output_schema}",
    )
