"""Incremental updates that keep window features exact despite late or out-of-order packets and repeated deliveries.

Distinct counts cannot be updated from a window's previous value. Each delivery is therefore
pre-aggregated into flows, which can be merged in any order, and each affected window is recomputed
from the flows of all deliveries. This state is stored in journals rather than executor memory, so no
watermark is needed to bound it and late packets are never dropped.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.operators.features import (
    to_flows,
    complete_windows,
    pre_aggregate_flows,
    summarise_flows,
    window_spans,
)
from tapwatch.operators.relational import with_hash_join_hint
from tapwatch.schemas import DELIVERED_PACKET_SCHEMA, WINDOW_KEY, enforce_schema
from tapwatch.session import checkpoint, run_concurrently, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources import filesystem
from tapwatch.sources.journal import (
    Journal,
    Region,
    layout_by_capture,
    layout_by_window,
)

_ARRIVAL_COLUMNS = ["last_received_at"]


@dataclass(frozen=True)
class Revision:
    """The changes produced by one delivery.

    Attributes:
        batch: The delivery's batch number, starting at 1.
        windows: The current features of each window that received packets or is no longer the first or
            last of its capture, with ``is_edge`` and ``last_received_at``.
        spans: The ``first_window`` and ``last_window`` of each capture in the delivery.
        region: The region containing those windows in a journal that uses ``layout_by_window``.
    """

    batch: int
    windows: DataFrame
    spans: DataFrame
    region: Region


class DeliveryHistory:
    """Tracks the flows and capture spans of all deliveries applied to an output folder.

    With ``fill_silence``, a revision also includes empty windows in the range a delivery adds to a capture's span.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        settings: Settings = DEFAULTS,
        *,
        fill_silence: bool = False,
    ):
        self._spark = spark
        self._settings = settings
        self._fill_silence = fill_silence
        self._applied = f"{out}/applied_deliveries"
        self._flows = Journal(
            spark, out, "delivered_flows", layout=layout_by_window(settings)
        )
        self._spans = Journal(
            spark, out, "capture_spans", ["capture_id"], layout_by_capture()
        )

    def apply(
        self,
        delivery: str,
        packets: DataFrame,
        write_revision: Callable[[Revision], None],
    ) -> bool:
        """Apply a named delivery as the next batch unless it was already applied, and return whether it ran.

        A delivery is marked as applied only after all writes succeed. An interrupted delivery is
        superseded by the next one, whether that is a retry or a different delivery.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", delivery, re.ASCII):
            raise ValueError(
                f"a delivery's name must be usable as a file name, unlike {delivery!r}"
            )
        marker_path = f"{self._applied}/{delivery}"
        if filesystem.exists(self._spark, marker_path):
            return False
        batch_no = filesystem.count_files(self._spark, self._applied) + 1
        self.apply_batch(
            batch_no,
            enforce_schema(packets, DELIVERED_PACKET_SCHEMA, f"delivery {delivery}"),
            write_revision,
        )
        filesystem.write_text(self._spark, marker_path, "")
        return True

    def apply_batch(
        self,
        batch_no: int,
        packets: DataFrame,
        write_revision: Callable[[Revision], None],
    ) -> None:
        """Apply a numbered batch of packets idempotently and pass its revision to ``write_revision``."""
        flows = to_flows(
            packets.withColumnRenamed("received_at", *_ARRIVAL_COLUMNS),
            self._settings,
            _ARRIVAL_COLUMNS,
        )
        # Each use of a micro-batch rereads it without column pruning, so derive its windows from the written flows.
        written_flows = self._flows.add_and_read(
            batch_no, pre_aggregate_flows(flows, _ARRIVAL_COLUMNS)
        )
        affected_windows, spans, region = self._find_due(
            batch_no, checkpoint(written_flows.select(*WINDOW_KEY).distinct())
        )
        stored_flows = self._flows.before(batch_no + 1, region).join(
            with_hash_join_hint(affected_windows), list(WINDOW_KEY), "left_semi"
        )
        windows = summarise_flows(
            stored_flows, self._settings, affected_windows, _ARRIVAL_COLUMNS
        )
        run_concurrently(
            self._spark,
            lambda: write_revision(Revision(batch_no, windows, spans, region)),
            lambda: self._spans.add(batch_no, spans),
        )

    def _find_due(
        self, batch_no: int, batch_windows: DataFrame
    ) -> tuple[DataFrame, DataFrame, Region]:
        """Return the windows to compute, their captures' updated spans, and their journal region."""
        spans = window_spans(batch_windows)
        previous_spans = (
            self._spans.before(batch_no, self._spans.layout.around(batch_windows))
            if batch_no > 1
            else spans.limit(0)
        )
        spans = checkpoint(
            with_columns(
                spans.join(
                    previous_spans.toDF("capture_id", "first_before", "last_before"),
                    "capture_id",
                    "left",
                ),
                first_window="least(first_window, first_before)",
                last_window="greatest(last_window, last_before)",
            )
        )
        current_edges = "first_window, false, true, last_window, false, true"
        previous_edges = "first_before, first_window < first_before, false, last_before, last_window > last_before, false"
        window_flags = [
            with_columns(batch_windows, is_due="true", is_edge="false"),
            spans.selectExpr(
                "capture_id", f"stack(4, {current_edges}, {previous_edges})"
            ),
        ]
        if self._fill_silence:
            new_ranges_expr = "stack(2, first_window, coalesce(first_before, last_window), last_before, last_window)"
            new_ranges = spans.selectExpr(
                "capture_id", f"{new_ranges_expr} AS (first_ts, last_ts)"
            )
            window_flags.append(
                complete_windows(new_ranges, self._settings.window_seconds).selectExpr(
                    "*", "true", "false"
                )
            )
        grouped_flags = reduce(DataFrame.union, window_flags).groupBy(*WINDOW_KEY)
        affected_windows = stage(
            grouped_flags.agg(
                *aliased_columns(is_due="max(is_due)", is_edge="max(is_edge)")
            )
            .filter("is_due")
            .drop("is_due")
        )
        return (
            affected_windows,
            spans.drop("first_before", "last_before"),
            self._flows.layout.around(affected_windows),
        )
