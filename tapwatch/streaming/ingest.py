"""A streaming job that deduplicates delivered packets and separates late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import HOUR_SECONDS, floor_time
from tapwatch.functions.traffic import is_late
from tapwatch.operators.traffic import with_window
from tapwatch.plans.maintenance import deduplicate_packets
from tapwatch.schemas import WINDOW_KEY
from tapwatch.session import checkpoint, run_concurrently, stage
from tapwatch.settings import DEFAULTS, Settings
from tapwatch.sources.journal import Journal, layout_by_window
from tapwatch.streaming.feed import Feed

_FRAME_KEY = ["capture_id", "frame_no"]
_FRAME_BLOCK = "shiftright(frame_no, 8)"


def start_packet_cleaning(
    spark: SparkSession,
    feed: Feed,
    settings: Settings = DEFAULTS,
    deadline_seconds: int = 120,
) -> StreamingQuery:
    """Write each frame once to ``on_time_packets``, or to ``late_packets`` if it missed its window's deadline.

    ``seen_frames`` stores every frame key, so duplicates are dropped no matter how late they arrive.
    """
    on_time_journal, late_journal = (
        Journal(spark, feed.out, name) for name in ("on_time_packets", "late_packets")
    )
    seen_journal = Journal(
        spark, feed.out, "seen_frames", layout=layout_by_window(settings, "ts")
    )

    def process_batch(packets: DataFrame, batch_id: int) -> None:
        frames = checkpoint(deduplicate_packets(packets))
        new_frames = (
            frames.join(
                _get_seen_keys_in_range(frames, seen_journal, batch_id),
                _FRAME_KEY,
                "left_anti",
            )
            if batch_id > 1
            else frames
        )
        missed_deadline = is_late(deadline_seconds, settings)
        run_concurrently(
            spark,
            lambda: on_time_journal.add(batch_id, new_frames.filter(~missed_deadline)),
            lambda: late_journal.add(batch_id, new_frames.filter(missed_deadline)),
            lambda: seen_journal.add(batch_id, new_frames.select(*_FRAME_KEY, "ts")),
        )

    return feed.start(feed.packets(spark), process_batch)


def _get_seen_keys_in_range(
    frames: DataFrame, seen_journal: Journal, batch_id: int
) -> DataFrame:
    """Return the frame keys from earlier batches that fall within this batch's frame number ranges.

    Frames mostly arrive in order, so the result is small. Staging it gives Spark its size, which
    avoids shuffling the whole batch for the join.
    """
    blocks = frames.groupBy(
        "capture_id",
        *aliased_columns(block=_FRAME_BLOCK, hour=floor_time("ts", HOUR_SECONDS)),
    )
    ranges = stage(
        blocks.agg(
            *aliased_columns(
                low="min(frame_no)",
                high="max(frame_no)",
                since="min(ts)",
                until="max(ts)",
            )
        )
    )
    seen_frames = seen_journal.before(
        batch_id,
        seen_journal.layout.around(with_columns(ranges, ts="stack(2, since, until)")),
        like=frames,
    )
    is_in_range = expr(
        f"capture_id = capture AND {_FRAME_BLOCK} = block AND frame_no BETWEEN low AND high"
    )
    frames_in_range = seen_frames.join(
        ranges.withColumnRenamed("capture_id", "capture"), is_in_range, "left_semi"
    )
    return stage(frames_in_range.select(_FRAME_KEY))


def lateness_report(
    spark: SparkSession, output_folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return on-time and late frame counts and the maximum delay per window, from ``start_packet_cleaning`` output."""
    on_time_frames, late_frames = (
        Journal(spark, output_folder, name).read()
        for name in ("on_time_packets", "late_packets")
    )
    frames = with_columns(on_time_frames, late="false").unionByName(
        with_columns(late_frames, late="true")
    )
    return (
        with_window(frames, settings)
        .groupBy(*WINDOW_KEY)
        .agg(
            *aliased_columns(
                on_time_frames="count_if(NOT late)",
                late_frames="count_if(late)",
                max_delay_micros="max(unix_micros(received_at) - unix_micros(ts))",
            )
        )
    )
