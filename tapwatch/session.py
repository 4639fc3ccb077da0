"""Spark session setup and management of the session's shared scratch space."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapwatch.sources.filesystem import TemporaryFolder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STAGING_FOLDER: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def build_session(app_name: str = "tapwatch", **options: str) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on this configuration."""
    default_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Unlike the default encoding, TIMESTAMP_MICROS has the statistics needed for predicate pushdown.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One micro-batch of the alert stream compiles more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**default_conf, **options})
        .getOrCreate()
    )


def _scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tapwatch-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    return TemporaryFolder(spark, _scratch_root(spark), purpose).path


@contextmanager
def short_lived_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data written by ``stage`` inside the block, so long-running streams do not exhaust storage."""
    with TemporaryFolder(spark, _scratch_root(spark), "batch") as staging_dir:
        token = _STAGING_FOLDER.set(staging_dir)
        try:
            yield
        finally:
            _STAGING_FOLDER.reset(token)


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, or a scratch directory for callers that only need the returned DataFrame."""
    return out or scratch_folder(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partitions: str) -> DataFrame:
    """Materialise a DataFrame like ``checkpoint``, but as Parquet for compression, pruning and size statistics."""
    return _write_and_read(rows, staging_path(rows.sparkSession), *partitions)


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build_fn`` and delete any intermediate data it staged."""
    path = staging_path(spark)
    with short_lived_staging(spark):
        return _write_and_read(build_fn(), path)


def staging_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage with the same lifetime as a staged table."""
    return (
        f"{_STAGING_FOLDER.get() or scratch_folder(spark, 'staged')}/{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    rows.write.partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size using cloudpickle, since executors may be unable to import its class."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
