"""Output tables: folders of Parquet files that support append, overwrite and upsert.

All writes use Spark's native writer, and updates use its dynamic partition overwrite. Each table
is registered under ``_tables/`` in its output folder before the first write. This keeps an empty
table readable and lets a job reject a folder that contains unrelated data.
"""

import json
import secrets
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import StructType

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import HOUR_SECONDS, floor_time, utc_date
from tapwatch.operators.relational import collect_bounded, null_safe_join
from tapwatch.session import checkpoint, run_concurrently, stage
from tapwatch.settings import Settings
from tapwatch.sources import filesystem

_MAX_PARTITIONS = 1_000_000
_ROWS_PER_PAGE = 1_024


def partition_by_packet_date() -> dict[str, Column]:
    """Partition packets by their UTC capture date."""
    return {"packet_date": utc_date("ts")}


def partition_by_period(
    settings: Settings, time_col: str = "window_start"
) -> dict[str, Column]:
    """Partition rows by the start, in epoch seconds, of the period containing ``time_col``."""
    hours = settings.partition_hours
    return {
        f"period_{hours}h": unix_seconds(floor_time(time_col, hours * HOUR_SECONDS))
    }


class TableMetadata:
    """Marks a table as managed by this library. ``layout`` describes its columns, or is None before the first write."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._table = f"{folder}/{name}"
        self._path = f"{folder}/_tables/{name}.json"
        is_registered = filesystem.exists(spark, self._path) and filesystem.exists(
            spark, self._table
        )
        self.layout = (
            json.loads(filesystem.read_text(spark, self._path) or "null")
            if is_registered
            else None
        )

    def declare(
        self, rows: DataFrame, may_change: bool = False, **properties: Any
    ) -> None:
        """Register the table, or validate the schema and properties against its stored metadata."""
        layout = {
            "schema": ", ".join(
                f"`{name.replace('`', '``')}` {dtype}" for name, dtype in rows.dtypes
            ),
            **properties,
        }
        if layout == self.layout:
            return
        if self.layout is None:
            filesystem.ensure_empty_folder(self._spark, self._table)
        elif not may_change:
            raise ValueError(
                f"{self._table} was written with other columns or partitions: {self.layout}"
            )
        filesystem.write_text(self._spark, self._path, json.dumps(layout))
        self.layout = layout


class Table:
    """A named table in an output folder. Supports one writer at a time.

    ``partitions`` maps each partition column to the expression that derives it, which must yield a non-null
    number, date or simple string. Partition pruning and updates use the first partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partitions: dict[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self.partitions = partitions or {}
        self._declaration = TableMetadata(spark, folder, name)
        self._swaps = f"{folder}/_tables"
        self._swap_note = f"{folder}/_tables/{name}.swap"
        if self.exists and filesystem.exists(spark, self._swap_note):
            self._finish_swap()

    @property
    def exists(self) -> bool:
        """Whether the table has ever been written, even without rows."""
        return self._layout is not None

    @property
    def _layout(self) -> dict[str, Any] | None:
        return self._declaration.layout

    @property
    def partition_column(self) -> str:
        """The top-level partition column."""
        return next(iter(self.partitions))

    def scan(self, partition_values: Sequence[Any] | None = None) -> DataFrame:
        """Read all partitions, or only those given, including the partition columns."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromDDL(self._layout["schema"])
        if partition_values is None:
            return self._load(schema, [self.path])
        # Pass explicit paths so Spark does not have to list the other partitions.
        paths = [
            path
            for path in map(self._folder_of, partition_values)
            if filesystem.exists(self.spark, path)
        ]
        return (
            self._load(schema, paths)
            if paths
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def read(self, partition_values: Sequence[Any] | None = None) -> DataFrame:
        """Read the stored rows without the derived partition columns."""
        return self.scan(partition_values).drop(*self._layout["partitions"])

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the distinct top-level partition values of ``rows``."""
        values = rows.select(self.partitions[self.partition_column]).distinct()
        return [
            row[0] for row in collect_bounded(values, _MAX_PARTITIONS, "partitions")
        ]

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        self._store(self._partitioned(rows), "overwrite", "static")
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._store(self._partitioned(rows), "append", "static")

    def write_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the leaf partitions that ``rows`` belong to."""
        self._store(self._partitioned(rows), "overwrite", "dynamic")

    def write_partition(self, partition: Any, rows: DataFrame) -> None:
        """Overwrite one top-level partition. All rows must belong to it."""
        top_level_col, *nested_cols = self.partitions
        writer = self._writer(
            self._arrange(self._partitioned(rows)).drop(top_level_col)
        ).partitionBy(*nested_cols)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
            self._folder_of(partition)
        )

    def revise_partitions(self, rows: DataFrame) -> None:
        """Like ``write_partitions``, but safe for rows read from the partitions being overwritten."""
        self._swap_in(
            self._partitioned(
                rows.select(StructType.fromDDL(self._layout["schema"]).names)
            )
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. The keys must determine the partition."""
        if not self.exists:
            self.append(rows)
            return
        rows = checkpoint(rows)
        if partition_values := self.partitions_of(rows):
            unchanged_rows = null_safe_join(
                self.read(partition_values), rows.select(*keys), keys, "left_anti"
            )
            self._swap_in(self._partitioned(unchanged_rows.unionByName(rows)))

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Delete the stored rows that match a row of ``scope`` on its columns, and insert ``rows``.

        Only partitions with matching rows are rewritten; the others are appended to.
        Retrying an interrupted call completes it.
        """
        if not self.exists:
            self.append(rows)
            return
        rows, scope = run_concurrently(
            self.spark, partial(stage, rows), partial(stage, scope.distinct())
        )
        incoming_rows = self._partitioned(rows)
        existing_rows = null_safe_join(
            self.scan(), with_columns(scope, _fate="'stale'"), scope.columns, "left"
        )
        partition_statuses = (
            existing_rows.select(
                self.partition_column, *aliased_columns(fate="coalesce(_fate, 'kept')")
            )
            .union(incoming_rows.select(self.partition_column, lit("new")))
            .distinct()
        )
        partitions_by_status = {"stale": set(), "kept": set(), "new": set()}
        for partition, status in collect_bounded(
            partition_statuses, _MAX_PARTITIONS, "partitions"
        ):
            partitions_by_status[status].add(partition)

        in_stale_partition = col(self.partition_column).isin(
            sorted(partitions_by_status["stale"])
        )
        partitions_to_clear = (
            partitions_by_status["stale"]
            - partitions_by_status["kept"]
            - partitions_by_status["new"]
        )
        if partitions_by_status["stale"] - partitions_to_clear:
            unchanged_rows = null_safe_join(
                self.scan(
                    sorted(partitions_by_status["stale"] & partitions_by_status["kept"])
                ),
                scope,
                scope.columns,
                "left_anti",
            )
            self._swap_in(
                unchanged_rows.unionByName(incoming_rows.filter(in_stale_partition))
            )
        # Dynamic overwrite skips partitions that receive no rows, so overwrite those by path.
        for partition in partitions_to_clear:
            self._writer(rows.limit(0)).mode("overwrite").save(
                self._folder_of(partition)
            )
        if partitions_by_status["new"] - partitions_by_status["stale"]:
            self._store(incoming_rows.filter(~in_stale_partition), "append", "static")

    def _swap_in(self, rows: DataFrame) -> None:
        """Overwrite partitions with rows that were partly read from them.

        Spark deletes a partition before moving its replacement in, so the rows are staged first.
        An interrupted swap is completed from the staged copy the next time the table is opened.
        """
        with filesystem.TemporaryFolder(
            self.spark, self._swaps, "swap", kept_on_failure=True
        ) as staging_folder:
            rows.write.parquet(f"{staging_folder}/rows")
            filesystem.write_text(
                self.spark, self._swap_note, staging_folder.rpartition("/")[2]
            )
            self._finish_swap()

    def _finish_swap(self) -> None:
        if staging_name := filesystem.read_text(self.spark, self._swap_note):
            rows = self.spark.read.schema(self._layout["schema"]).parquet(
                f"{self._swaps}/{staging_name}/rows"
            )
            self._store(rows, "overwrite", "dynamic")
            filesystem.write_text(self.spark, self._swap_note, "")

    def _folder_of(self, partition: Any) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns, then register the table or validate the schema against its metadata."""
        rows = with_columns(rows, **self.partitions)
        self._declaration.declare(
            rows, may_change=not self.partitions, partitions=list(self.partitions)
        )
        return rows

    def _store(self, rows: DataFrame, mode: str, overwrite_mode: str) -> None:
        writer = self._writer(self._arrange(rows)).partitionBy(
            *self._layout["partitions"]
        )
        # With the default attempt ID, Hadoop would also commit the completed tasks of a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        writer.mode(mode).options(
            partitionOverwriteMode=overwrite_mode, **attempt_options
        ).save(self.path)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Adaptive query execution splits large partitions."""
        return rows.hint("rebalance", *self.partitions) if self.partitions else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


class PacketTable(Table):
    """Packets, partitioned by date by default. Tasks read adjacent files or rows, so writes need no shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str = "packets",
        partitions: dict[str, Column] | None = None,
    ):
        super().__init__(spark, folder, name, partitions or partition_by_packet_date())

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows


class SortedTable(Table):
    """A table sorted by ``order`` with small Parquet pages, so filters on those columns skip most of a large file."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partitions: dict[str, Column],
        order: Sequence[str],
    ):
        self._order = order
        super().__init__(spark, folder, name, partitions)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_cols = [name for name in self.partitions if name in rows.columns]
        writer = super()._writer(
            rows.sortWithinPartitions(*partition_cols, *self._order)
        )
        return writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)


def quarantine_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return a table for rejected input, partitioned by ``reason``."""
    return Table(spark, folder, name, {"rejected_for": col("reason")})
