"""Analyst-facing outputs built from scored windows: incidents, top talkers and dashboard rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from tapwatch.functions.expressions import aliased_columns
from tapwatch.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
)
from tapwatch.functions.traffic import HAS_ADDRESSES
from tapwatch.operators.ordered import merge_spans, with_running_aggregates
from tapwatch.operators.relational import with_hash_join_hint, null_safe_join
from tapwatch.operators.scoring import IS_ATTACK, IS_FLAGGED, IS_THREAT_CLASS
from tapwatch.operators.traffic import VOLUME_AGGREGATES, with_sensor, with_window
from tapwatch.schemas import HOST_PAIR, PREDICTION_COLUMNS, WINDOW_KEY
from tapwatch.session import stage
from tapwatch.settings import DEFAULTS, Settings


def merge_incidents(predictions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge a capture's consecutive windows with the same predicted threat into one incident."""
    threats = predictions.filter(IS_THREAT_CLASS).select(
        "capture_id",
        *aliased_columns(
            threat_class="predicted_class_1",
            first_ts="window_start",
            last_ts="window_start",
            window_count="1L",
            confirmed_windows=f"bigint({IS_ATTACK})",
            peak_confidence="max_pred_val",
            packet_count="all_packets_count",
        ),
    )
    measures = {
        "window_count": "sum",
        "confirmed_windows": "sum",
        "peak_confidence": "max",
        "packet_count": "sum",
    }
    merged = merge_spans(
        threats,
        ("capture_id", "threat_class"),
        settings.window_seconds * MICROS_PER_SECOND,
        **measures,
    )
    span_columns = aliased_columns(
        started_at="first_ts", ended_at=add_seconds("last_ts", settings.window_seconds)
    )
    return merged.select("capture_id", *span_columns, "threat_class", *measures)


def verdict_incidents(predictions: DataFrame) -> DataFrame:
    """Build incidents that open on an attack verdict and close on the capture's next normal verdict.

    Attack windows belong to the same incident exactly when they share their next normal window, so no
    state has to be tracked across the capture. ``closed_at`` is null while an incident is open.
    """
    unequivocal = predictions.filter("verdict != 'equivocal'").select(
        *WINDOW_KEY, "verdict", "binary_prediction"
    )
    with_closed_at = with_running_aggregates(
        unequivocal,
        ["capture_id"],
        f"-floor(unix_seconds(window_start) / {DAY_SECONDS})",
        [desc("window_start")],
        closed_at=("min", "IF(verdict = 'normal', window_start, NULL)"),
    )
    return (
        with_closed_at.filter(IS_ATTACK)
        .groupBy("capture_id", "closed_at")
        .agg(
            *aliased_columns(
                opened_at="min(window_start)",
                attack_windows="count(*)",
                peak_score="max(binary_prediction)",
            )
        )
        .select("capture_id", "opened_at", "closed_at", "attack_windows", "peak_score")
    )


def top_talkers(
    predictions: DataFrame,
    packets: DataFrame,
    top_n: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top host pairs by packet count in each window flagged by either model.

    Only packets in flagged windows are counted. Spark applies the rank limit before the shuffle, so a
    window with millions of spoofed sources never ends up in a single task.
    """
    flagged = stage(
        predictions.filter(IS_FLAGGED).select(
            *WINDOW_KEY, "predicted_class_1", "verdict", "all_packets_count"
        )
    )
    flagged_keys = with_hash_join_hint(flagged.select(*WINDOW_KEY))
    flagged_packets = null_safe_join(
        with_window(packets.filter(HAS_ADDRESSES), settings),
        flagged_keys,
        WINDOW_KEY,
        "left_semi",
    )
    pair_volumes = flagged_packets.groupBy(*WINDOW_KEY, *HOST_PAIR).agg(
        *aliased_columns(**VOLUME_AGGREGATES)
    )
    rank_spec = Window.partitionBy(*WINDOW_KEY).orderBy(
        desc("packet_count"), *HOST_PAIR
    )
    top_pairs = pair_volumes.withColumn(
        "talker_rank", row_number().over(rank_spec)
    ).filter(f"talker_rank <= {top_n}")
    return top_pairs.join(flagged, list(WINDOW_KEY)).selectExpr(
        *WINDOW_KEY,
        "talker_rank",
        "predicted_class_1",
        "verdict",
        *HOST_PAIR,
        *VOLUME_AGGREGATES,
        "packet_count / all_packets_count AS packet_share",
    )


def alert_rollup(predictions: DataFrame, captures: DataFrame) -> DataFrame:
    """Aggregate window and verdict counts by sensor, hour and predicted class."""
    verdict_aggs = {
        f"{verdict}_windows": f"count_if(verdict = '{verdict}')"
        for verdict in ("attack", "equivocal", "normal")
    }
    per_capture = predictions.groupBy(
        "capture_id",
        *aliased_columns(hour_start=floor_time("window_start", HOUR_SECONDS)),
        "predicted_class_1",
    ).agg(
        *aliased_columns(
            windows="count(*)",
            confidence="sum(max_pred_val)",
            last_window="max(window_start)",
            **verdict_aggs,
        )
    )
    return (
        with_sensor(per_capture, captures)
        .groupBy("sensor", "hour_start", "predicted_class_1")
        .agg(
            *aliased_columns(
                window_count="sum(windows)",
                capture_count="count(*)",
                **{name: f"sum({name})" for name in verdict_aggs},
                mean_confidence="sum(confidence) / sum(windows)",
                last_window="max(last_window)",
            )
        )
    )


def find_model_disagreements(predictions: DataFrame) -> DataFrame:
    """Find windows where the two models disagree. An attack verdict without a threat class may be a new threat."""
    disagreement = f"""CASE
        WHEN {IS_ATTACK} AND NOT {IS_THREAT_CLASS} THEN 'unknown_threat'
        WHEN verdict = 'normal' AND {IS_THREAT_CLASS} THEN 'unconfirmed_threat' END"""
    return predictions.select(
        *WINDOW_KEY,
        *aliased_columns(disagreement=disagreement),
        *PREDICTION_COLUMNS,
        "all_packets_count",
        "top_5_internal_protocols",
    ).filter("disagreement IS NOT NULL")
