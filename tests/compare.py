"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapwatch.schemas import NUMERIC_FEATURES

TABLES = (
    "packets",
    "captures",
    "attack_runs",
    "dissected_frames",
    "packet_lines",
    "baseline_windows",
    "feature_files",
    "stored_models",
    "threat_classes",
)


@cache
def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(
    sql: str, data_dir: str | None = None, **tables: DataFrame | pa.Table
) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``. Keyword arguments add or override tables."""
    if data_dir:
        tables = {name: read_table(data_dir, name) for name in TABLES} | tables
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in tables.items():
            connection.register(
                "given", table.toArrow() if isinstance(table, DataFrame) else table
            )
            connection.execute(f"CREATE TABLE {name} AS FROM given")
        return pa.table(connection.sql(sql))


def records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert rows to dicts with timezone-aware timestamps."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def values(df: DataFrame, *columns: str) -> list:
    """Collect several columns as sorted tuples, or a single column as sorted values."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in records(df.selectExpr(*columns))), key=_order
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def to_feature_matrix(windows: pa.Table) -> np.ndarray:
    """Return the 33 numeric features of each window, replacing null and non-finite values with 0."""
    return np.nan_to_num(
        windows.select(NUMERIC_FEATURES).to_pandas().to_numpy(float), posinf=0, neginf=0
    )


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield counts of the block's ``tasks`` and rows ``read``, ``written`` and ``shuffled``, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    counts = {"tasks": 0, "read": 0, "written": 0, "shuffled": 0}

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    ):
        metrics = context.statusStore().lastStageAttempt(stage_id)
        counts["tasks"] += metrics.numCompleteTasks()
        counts["read"] += metrics.inputRecords()
        counts["written"] += metrics.outputRecords()
        counts["shuffled"] += metrics.shuffleWriteRecords()


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order and floating-point error."""
    actual, expected = (
        sorted(records(rows), key=lambda row: _order(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
    assert len(actual) == len(expected)


def _order(row) -> list:
    """Build a sort key with non-float columns first, so floating-point error cannot misalign rows."""
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    return [
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def _close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(found) is type(wanted) and found == wanted
