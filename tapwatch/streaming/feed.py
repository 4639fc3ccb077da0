"""Folder configuration, triggers and sources shared by all streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tapwatch.schemas import DELIVERED_PACKET_SCHEMA, to_ddl
from tapwatch.session import short_lived_staging
from tapwatch.sources import filesystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Feed:
    """The folders and trigger settings of a streaming job.

    Attributes:
        source: Input folder. Each file must appear atomically and under a new name.
        checkpoint: Spark checkpoint location, from which a restarted job resumes.
        out: Output folder, exclusive to this job.
        files_per_batch: Maximum number of files per micro-batch, or None for no limit.
        interval_seconds: Trigger interval, or None to process the available files and stop.
    """

    source: str
    checkpoint: str
    out: str
    files_per_batch: int | None = None
    interval_seconds: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader for the source folder and its subfolders."""
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files over a week older than the newest one, such as late-arriving copies.
        return spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **rate_limit_options
        )

    def packets(
        self, spark: SparkSession, *, with_heartbeats: bool = False
    ) -> DataFrame:
        """Stream delivered packets from the source's Parquet files. Rows with a null ``capture_id`` are heartbeats."""
        rows = (
            self.reader(spark)
            .schema(to_ddl(DELIVERED_PACKET_SCHEMA))
            .parquet(self.source)
        )
        return rows if with_heartbeats else rows.filter("capture_id IS NOT NULL")

    def files(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` and ``length`` of each source file, using one task per core.

        By default Spark starts a listing task for every new file. Listing parallelism is capped in a separate
        session to leave the caller's config unchanged. The returned stream still belongs to the caller's session.
        """
        source_session = spark.newSession()
        num_tasks = spark.sparkContext.defaultParallelism
        view_name = f"files_{uuid.uuid4().hex}"
        for key, value in (
            spark.conf.getAll.items() - source_session.conf.getAll.items()
        ):
            source_session.conf.set(key, value)
        source_session.conf.set(_LISTING_PARALLELISM_KEY, num_tasks)
        self.reader(source_session).format("binaryFile").schema(
            _BINARY_FILE_SCHEMA
        ).load(self.source).createGlobalTempView(view_name)
        try:
            files = spark.readStream.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            return files.select("path", "length").coalesce(num_tasks)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    def announced_files(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the ``uri`` and ``modified_at`` of a batch's files from the checkpoint's source log.

        An empty file triggers a batch but produces no rows, so this is the only cheap way to detect it.
        """
        log_path = f"{self.checkpoint}/sources/0/{batch_id - 1}"
        log_reader = spark.read.schema("path string, timestamp bigint, batchId bigint")
        batch_entries = log_reader.json(
            log_path if filesystem.exists(spark, log_path) else f"{log_path}.compact"
        ).filter(f"batchId = {batch_id - 1}")
        return batch_entries.selectExpr(
            "url_decode(replace(path, '+', '%2B')) AS uri",
            "timestamp_millis(timestamp) modified_at",
        )

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start passing each micro-batch and its 1-based ID to ``batch_handler``. Both are replayed after a failure."""
        spark = stream.sparkSession
        marker_path = f"{self.out}/_checkpoint_location"
        if filesystem.exists(spark, marker_path) and not filesystem.exists(
            spark, f"{self.checkpoint}/metadata"
        ):
            raise ValueError(
                f"{self.out} belongs to the stream with checkpoint {filesystem.read_text(spark, marker_path)}; "
                "a new checkpoint needs a new output folder"
            )

        def process_batch_with_cleanup(rows: DataFrame, spark_batch_id: int) -> None:
            with short_lived_staging(spark):
                batch_handler(rows, spark_batch_id + 1)

        interval = self.interval_seconds
        trigger_options = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval} seconds"}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
        )
        query = writer.foreachBatch(process_batch_with_cleanup).start()
        filesystem.write_text(spark, marker_path, self.checkpoint)
        return query
