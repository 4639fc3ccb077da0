"""Ground-truth window labels from the manually maintained log of simulated attacks."""

from pyspark.sql import DataFrame

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.functions.times import MICROS_PER_SECOND, floor_time
from tapwatch.operators.features import window_spans
from tapwatch.operators.ordered import expand_range
from tapwatch.operators.relational import null_safe_join
from tapwatch.schemas import WINDOW_KEY
from tapwatch.settings import DEFAULTS, BENIGN_LABEL, Settings

# Deduplication key: log entries that match on these columns describe the same attack.
ATTACK_KEY = ("capture_id", "label", "started_at", "ended_at")

_REJECT_REASON_SQL = """CASE
    WHEN coalesce(label, '') = '' THEN 'missing_label'
    WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
    WHEN started_at >= ended_at THEN 'empty_span' END"""


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have a label and start before they end."""
    return runs.filter(f"({_REJECT_REASON_SQL}) IS NULL")


def unusable_runs(runs: DataFrame) -> DataFrame:
    """Return the invalid runs, each with its rejection ``reason``."""
    return with_columns(runs, reason=_REJECT_REASON_SQL).filter("reason IS NOT NULL")


def match_attacks_to_windows(
    windows: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per distinct attack and overlapping window, with its lowest ``run_id`` and the ``overlap``.

    Each attack is clipped to its capture's time range and exploded into windows, which turns the range
    join into an equi-join. Clipping keeps a mistyped year in the log from inflating the row count.
    """
    window_seconds = settings.window_seconds
    attacks = (
        filter_valid_runs(runs)
        .groupBy(*ATTACK_KEY)
        .agg(*aliased_columns(run_id="min(run_id)"))
    )
    attacks_with_bounds = with_columns(
        null_safe_join(attacks, window_spans(windows), ["capture_id"]),
        opening=floor_time("started_at", window_seconds),
    )
    attack_windows = expand_range(
        attacks_with_bounds,
        "start",
        "unix_micros(greatest(opening, first_window))",
        "least(unix_micros(ended_at) - 1, unix_micros(last_window))",
        window_seconds * MICROS_PER_SECOND,
    )
    overlap = f"least(unix_micros(ended_at), start + {window_seconds * MICROS_PER_SECOND}) - greatest(unix_micros(started_at), start)"
    return attack_windows.select(
        *ATTACK_KEY,
        "run_id",
        *aliased_columns(window_start="timestamp_micros(start)", overlap=overlap),
    )


def label_windows(
    windows: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``label`` of the attack that overlaps each window longest, breaking ties by lowest ``run_id``."""
    labels = (
        match_attacks_to_windows(windows, runs, settings)
        .groupBy(*WINDOW_KEY)
        .agg(*aliased_columns(label="min_by(label, struct(-overlap, run_id))"))
    )
    return with_columns(
        windows.join(labels, list(WINDOW_KEY), "left"),
        label=f"coalesce(label, '{BENIGN_LABEL}')",
    )
