"""General-purpose join helpers and size-aware DataFrame utilities."""

import math
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapwatch.schemas import Schema, to_ddl

_BROADCAST_BYTES = 10 << 20
_SALT_BUCKETS = 64
_TASK_BYTES = 8 << 20
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality, keeping the left side's key columns.

    Unless Spark broadcasts one side, both sides are reshuffled. Adaptive query execution (AQE)
    needs this plan shape to split skewed partitions.
    """
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = expr(" AND ".join(f"{key} <=> _right_{key}" for key in keys))
    return left.join(renamed, condition, how).drop(*(f"_right_{key}" for key in keys))


def with_hash_join_hint(keys: DataFrame) -> DataFrame:
    """Make the much smaller side of a join the build side, so the other side is streamed without buffering.

    Above the broadcast threshold, Spark would otherwise use a sort-merge join with a fixed number of tasks.
    """
    broadcast_threshold = (
        keys.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        keys
        if _estimated_bytes(keys) <= broadcast_threshold
        else keys.hint("shuffle_hash")
    )


def look_up(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: str,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a stateful stream to a lookup table, where AQE skew handling is unavailable.

    A small lookup table is broadcast. A larger one is replicated per salt bucket, and a hash of the
    stream's ``salt`` column distributes each join key across the buckets.
    """
    if _estimated_bytes(lookup_df) <= broadcast_bytes:
        return stream_df.join(broadcast(lookup_df), key, "left")
    replicated = lookup_df.withColumn("_salt", explode(lit(list(range(_SALT_BUCKETS)))))
    salted = stream_df.withColumn("_salt", pmod(F.hash(salt), lit(_SALT_BUCKETS)))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small local dataset. It has size statistics and requires no Python tasks."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to bound the source file bytes processed per task.

    Compressed rows expand about 30x in a hash table, so the target size is far below an input split.
    Non-file sources are capped at one split per partition, since their estimate may come from a join.
    """
    spark, total_bytes = rows.sparkSession, 0
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    for source in map(sources.apply, range(sources.size())):
        if source.isStreaming():
            return 1
        estimate = int(source.stats().sizeInBytes())
        if estimate != _UNKNOWN_BYTES:
            is_rdd = source.nodeName() == "LogicalRDD"
            total_bytes += (
                min(estimate, source.rdd().getNumPartitions() * split_bytes)
                if is_rdd
                else estimate
            )
    return (
        1
        if total_bytes <= _TASK_BYTES
        else max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
        )
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a file scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
