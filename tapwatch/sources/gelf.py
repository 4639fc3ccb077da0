"""Read, write and send alerts as GELF records: NUL-terminated UTF-8 JSON objects for log server ingestion."""

import socket
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.operators.relational import null_safe_join
from tapwatch.schemas import WINDOW_KEY
from tapwatch.session import checkpoint
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.tables import Table, partition_by_period

# Runs on an executor and sends one partition's records in order.
Sender = Callable[[Iterator[bytes]], None]

# Maps each column to its GELF field name and type. GELF requires an underscore prefix on custom fields.
_FIELDS = {
    "host": ("host", "string"),
    "short_message": ("short_message", "string"),
    "level": ("level", "int"),
    "alert_id": ("_alert_id", "string"),
    "capture_id": ("_capture_id", "bigint"),
    "module": ("_module", "string"),
    "send_order": ("_send_order", "int"),
    "outcome": ("_outcome", "string"),
}
# Streaming logs add a revision number, which identifies an alert's latest record, and a withdrawal flag.
_LIVE_FIELDS = {
    **_FIELDS,
    "revision": ("_revision", "bigint"),
    "withdrawn": ("_withdrawn", "int"),
}
_SEND_ORDER = ("window_start", "capture_id", "send_order")
Fields = dict[str, tuple[str, str]]


def _to_json_sql(fields: Fields) -> str:
    struct_fields = ", ".join(
        f"{column} AS {field}" for column, (field, _) in fields.items()
    )
    return f"to_json(struct('1.1' AS version, unix_seconds(window_start) AS timestamp, {struct_fields}))"


def _read_gelf_records(
    spark: SparkSession, paths: list[str], fields: Fields
) -> DataFrame:
    schema_ddl = ", ".join(
        ["timestamp bigint", *(" ".join(field) for field in fields.values())]
    )
    raw_df = spark.read.schema("value string").text(
        paths, lineSep="\0", recursiveFileLookup=True
    )
    parsed_df = raw_df.selectExpr(
        f"from_json(value, '{schema_ddl}', map('mode', 'FAILFAST')) AS record"
    )
    columns = {column: f"record.{field}" for column, (field, _) in fields.items()}
    return parsed_df.select(
        *aliased_columns(window_start="timestamp_seconds(record.timestamp)", **columns)
    )


def _send_records(df: DataFrame, fields: Fields, sender: Sender) -> None:
    """Send records from the executors. A window's two records share a partition, multiclass record first."""
    sorted_df = (
        df.repartition(*WINDOW_KEY)
        .sortWithinPartitions(*_SEND_ORDER)
        .selectExpr(_to_json_sql(fields))
    )
    sorted_df.foreachPartition(
        lambda rows: sender(row[0].encode() + b"\0" for row in rows)
    )


class AlertLog(Table):
    """The ``alerts`` table in a batch job's output directory. Its files can be piped directly to a log server."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
    ):
        super().__init__(spark, output_dir, "alerts", partition_by_period(settings))

    def publish(
        self,
        df: DataFrame,
        sender: Sender | None = None,
        captures: DataFrame | None = None,
    ) -> None:
        """Upsert records into the log and send new or changed ones through ``sender``.

        If ``captures`` is given, replace all existing records for those captures. Records are sent before
        they are written, so delivery is at-least-once: a failure can duplicate an alert but never lose one.
        """
        if sender:
            changed_df = df = checkpoint(df)
            if self.exists:
                changed_df = null_safe_join(
                    df, self.read(self.partitions_of(df)), df.columns, "left_anti"
                )
            _send_records(changed_df, _FIELDS, sender)
        if captures is None:
            self.upsert(df, (*WINDOW_KEY, "send_order"))
        else:
            self.replace(df, captures.select("capture_id"))

    def _arrange(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._arrange(df)
            .sortWithinPartitions(self.partition_column, *WINDOW_KEY, "send_order")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = [name for name in self.partitions if name in df.columns]
        return (
            df.select(*aliased_columns(value=_to_json_sql(_FIELDS)), *partition_cols)
            .write.format("text")
            .option("lineSep", "\0")
        )

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        return with_columns(
            _read_gelf_records(self.spark, paths, _FIELDS), **self.partitions
        ).select(*schema.names)


class LiveAlertLog(Table):
    """The append-only ``alerts`` table in a streaming job's output directory.

    Updates and withdrawals append a record with the same alert id and the batch id as its ``revision``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, "alerts", {"batch": col("revision")})

    def publish(
        self,
        batch_id: int,
        df: DataFrame,
        sender: Sender | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Send, then write, a batch's records and withdrawals. A replay resends them, but the write is idempotent."""
        df = with_columns(df, withdrawn="0")
        if withdrawn is not None:
            tombstones_df = with_columns(
                withdrawn, withdrawn="1", short_message="module || ': Alert withdrawn.'"
            )
            df = df.unionByName(tombstones_df)
        df = with_columns(df, revision=f"{batch_id}L")
        if sender:
            _send_records(df, _LIVE_FIELDS, sender)
        self.write_partitions(df)

    def current(self) -> DataFrame:
        """Return the latest record for each alert, excluding withdrawn alerts."""
        latest_df = (
            self.read()
            .groupBy("alert_id")
            .agg(*aliased_columns(record="max_by(struct(*), revision)"))
            .select("record.*")
        )
        return latest_df.filter("withdrawn = 0").drop("withdrawn", "revision")

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.repartition(*WINDOW_KEY).sortWithinPartitions("batch", *_SEND_ORDER)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*aliased_columns(value=_to_json_sql(_LIVE_FIELDS)), "batch")
            .write.format("text")
            .option("lineSep", "\0")
        )

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        return with_columns(
            _read_gelf_records(self.spark, paths, _LIVE_FIELDS), **self.partitions
        ).select(*schema.names)


def tcp_sender(host: str, port: int, timeout_seconds: float = 30) -> Sender:
    """Create a sender for a log server's GELF TCP input. Empty partitions do not open a connection."""

    def send_partition(records: Iterator[bytes]) -> None:
        if (first_record := next(records, None)) is not None:
            with socket.create_connection((host, port), timeout_seconds) as connection:
                connection.sendall(first_record)
                for record in records:
                    connection.sendall(record)

    return send_partition
