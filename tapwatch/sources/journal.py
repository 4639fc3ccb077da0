"""Merge-on-read tables whose streaming update cost depends on batch size rather than table history.

Each batch writes its changed rows to its own directory, and readers select the latest row for each
key. Earlier directories are immutable, so an interrupted write loses no data, and a replayed batch
reads the same snapshot as its first attempt.

Every 16th batch is compacted with the previous 15, every 256th with the previous 255, and so on. Readers
therefore open only a few directories, whose names are derived from the batch id. Rows are sorted so that
Parquet statistics can skip the pages a batch does not need.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import HOUR_SECONDS
from tapwatch.operators.relational import create_local_df
from tapwatch.session import stage
from tapwatch.settings import Settings
from tapwatch.sources import filesystem
from tapwatch.sources.tables import TableMetadata

NUM_BUCKETS = 4_096
_COMPACTION_LEVELS = (4_096, 256, 16, 1)
_RANGES_PER_SCAN = 32
# The lambda keeps a filter out of whole-stage code generation, which would fuse a region's many range predicates
# with the scan and downstream operators into one method too large for the JVM to compile.
_CODEGEN_BARRIER = "exists(array(_batch), batch -> batch IS NOT NULL)"
_WRITER_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Layout:
    """A journal's physical layout, defined by integer SQL expressions that depend only on the row key.

    ``group`` assigns a row to one of ``NUM_BUCKETS`` buckets. ``first`` and ``last`` bound its range on a
    dimension such as time. Compacted batches are partitioned by ``shelf``.
    """

    shelf: str
    group: str
    first: str = "0"
    last: str | None = None

    def place(self, df: DataFrame) -> DataFrame:
        """Add the partition, bucket and range-bound columns."""
        layout_exprs = {
            "_shelf": self.shelf,
            "_group": self.group,
            "_first": self.first,
            "_last": self.last or self.first,
        }
        return with_columns(
            df, **{name: f"bigint({expr})" for name, expr in layout_exprs.items()}
        )

    def around(self, df: DataFrame) -> "Region":
        """Return a region covering every row whose range overlaps a row of ``df`` in the same bucket."""
        agg_exprs = aliased_columns(
            first="min(_first)", last="max(_last)", shelves="collect_set(_shelf)"
        )
        buckets = sorted(self.place(df).groupBy("_group").agg(*agg_exprs).collect())
        predicates = [
            f"_group BETWEEN {chunk[0][0]} AND {chunk[-1][0]} "
            f"AND _last >= {min(row.first for row in chunk)} AND _first <= {max(row.last for row in chunk)}"
            for chunk in itertools.batched(
                buckets, math.ceil(len(buckets) / _RANGES_PER_SCAN) or 1
            )
        ]
        return Region(
            " OR ".join(predicates) or "false",
            sorted({partition for row in buckets for partition in row.shelves}),
        )


@dataclass(frozen=True)
class Region:
    """A scan filter: a predicate on the layout columns (``test``) and the partitions to read (``shelves``), if known."""

    test: str = "true"
    shelves: Sequence[int] | None = None


def layout_by_window(settings: Settings, time_col: str = "window_start") -> Layout:
    """Return a time-partitioned layout for rows keyed by capture and timestamp."""
    epoch_seconds = f"unix_seconds({time_col})"
    return Layout(
        f"floor({epoch_seconds} / {settings.partition_hours * HOUR_SECONDS})",
        f"pmod(capture_id, {NUM_BUCKETS})",
        epoch_seconds,
    )


def layout_by_capture(start_expr: str = "0", end_expr: str | None = None) -> Layout:
    """Return a layout for rows that may span an entire capture.

    Consecutive capture ids share a partition, so reads can skip the partitions of finished captures.
    """
    return Layout(
        "pmod(shiftright(capture_id, 8), 256)",
        f"pmod(capture_id, {NUM_BUCKETS})",
        start_expr,
        end_expr,
    )


class Journal:
    """A named table in an output directory, written by a single stream with batch ids starting at 1.

    With ``keys``, writes are upserts; otherwise all rows are retained. Without a ``layout``, the stream
    never reads its rows back, so compaction is disabled. Readers can omit both arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        keys: Sequence[str] = (),
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.path = f"{output_dir}/{name}"
        self.layout = layout
        self._declaration = TableMetadata(spark, output_dir, name)
        self._keys = list(keys)

    @property
    def exists(self) -> bool:
        """Whether any batch, even an empty one, has started writing."""
        return self._declaration.layout is not None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        marker_path = f"{self.path}/_latest_batch"
        has_batches = filesystem.exists(self.spark, marker_path)
        return self.before(
            int(filesystem.read_text(self.spark, marker_path)) + 1 if has_batches else 1
        )

    def before(
        self, batch_id: int, region: Region = Region(), like: DataFrame | None = None
    ) -> DataFrame:
        """Return a region's snapshot before ``batch_id``. ``like`` supplies the schema if the table does not exist."""
        if not self.exists:
            if like is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return like.limit(0)
        stored_df = self._load(self._folders(0, batch_id - 1, region.shelves))
        latest_df = self._latest(
            stored_df
            if region == Region()
            else stored_df.filter(region.test).filter(_CODEGEN_BARRIER)
        )
        return latest_df.filter("NOT _is_withdrawn").drop(
            "_batch", "_is_withdrawn", "_shelf", "_group", "_first", "_last"
        )

    def add(
        self, batch_id: int, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Write a batch's rows and tombstones for the ``withdrawn`` keys, overwriting any previous attempt."""
        df = with_columns(df, _is_withdrawn="false")
        if withdrawn is not None:
            df = df.unionByName(
                with_columns(withdrawn.select(self._keys), _is_withdrawn="true"),
                allowMissingColumns=True,
            )
        df = with_columns(
            self.layout.place(df) if self.layout else df, _batch=f"{batch_id}L"
        )
        self._declaration.declare(df, keys=self._keys, merges=bool(self.layout))

        sort_cols = ["_shelf", "_group", "_first"]
        if (num_batches := self._span(batch_id)) > 1:
            compacted_df = self._latest(
                self._load(
                    self._folders(batch_id - num_batches, batch_id - 1)
                ).unionByName(df)
            )
            partitioned_df = with_columns(
                compacted_df.repartitionByRange(*sort_cols), shelf="_shelf"
            )
            writer = partitioned_df.sortWithinPartitions(
                "shelf", *sort_cols
            ).write.partitionBy("shelf")
        else:
            writer = (
                df.sortWithinPartitions(*sort_cols[1:]) if self.layout else df
            ).write
        writer.options(partitionOverwriteMode="static", **_WRITER_OPTIONS).parquet(
            self._folder(batch_id), "overwrite"
        )
        filesystem.write_text(self.spark, f"{self.path}/_latest_batch", str(batch_id))

    def add_and_read(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch with ``add`` and return its materialized rows to avoid recomputation downstream."""
        if self.exists and self._span(batch_id) > 1:
            # This batch triggers compaction, so reading its rows back would also scan the earlier batches.
            staged_df = stage(df)
            self.add(batch_id, staged_df)
            return staged_df
        self.add(batch_id, df)
        return self._load([self._folder(batch_id)]).select(df.columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:09}"

    def _span(self, batch_id: int) -> int:
        """Return the number of batches, ending at ``batch_id``, stored in that batch's directory."""
        return (
            next(level for level in _COMPACTION_LEVELS if batch_id % level == 0)
            if self._declaration.layout["merges"]
            else 1
        )

    def _folders(
        self,
        after_batch_id: int,
        batch_id: int,
        partitions: Sequence[int] | None = None,
    ) -> list[str]:
        """List the committed directories covering the batch range ``(after_batch_id, batch_id]``."""
        paths = []
        while batch_id > after_batch_id:
            batch_dir, num_batches = self._folder(batch_id), self._span(batch_id)
            if not filesystem.exists(self.spark, f"{batch_dir}/_SUCCESS"):
                num_batches = 1
            elif num_batches == 1 or partitions is None:
                paths.append(batch_dir)
            else:
                partition_paths = (
                    f"{batch_dir}/shelf={partition}" for partition in partitions
                )
                paths += [
                    path
                    for path in partition_paths
                    if filesystem.exists(self.spark, path)
                ]
            batch_id -= num_batches
        return paths

    def _latest(self, df: DataFrame) -> DataFrame:
        if not (keys := self._declaration.layout["keys"]):
            return df
        value_struct = struct(*(name for name in df.columns if name not in keys))
        latest_df = df.groupBy(*keys).agg(max_by(value_struct, "_batch").alias("_row"))
        return latest_df.select(*keys, "_row.*").select(*df.columns)

    def _load(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromDDL(self._declaration.layout["schema"])
        if not paths:
            return create_local_df(
                self.spark,
                [],
                {field.name: field.dataType.simpleString() for field in schema},
            )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
