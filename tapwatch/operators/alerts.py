"""Build two alerts for every scored window, one per model, including windows classified as normal."""

from pyspark.sql import DataFrame

from tapwatch.functions.expressions import (
    with_columns,
    aliased_columns,
    string_array_literal,
)
from tapwatch.operators.relational import null_safe_join
from tapwatch.schemas import WINDOW_KEY

# Module names used in alerts from the multiclass and binary models, and their syslog level (debug).
CLASS_MODULE = "Threat detection module"
VERDICT_MODULE = "Unknown threat detection module"
ALERT_LEVEL = 7

MESSAGE_COLUMNS = ("multiclass_message", "binary_message")

_CLASS_PERCENT = "round(max_pred_val * 100, 2)"
_RUNNER_UP = "IF(max_pred_val < 1, predicted_class_2, NULL)"
_RUNNER_UP_PERCENT = "IF(max_pred_val < 1, round(second_pred_val * 100, 2), NULL)"
_ATTACK_PERCENT = "IF(verdict != 'equivocal', round(binary_prediction * 100, 2), NULL)"


def with_messages(
    predictions: DataFrame, class_descriptions: dict[str, str]
) -> DataFrame:
    """Add a human-readable alert message for each model. ``class_descriptions`` maps labels to message text.

    The runner-up is omitted at 100% confidence, and the score is omitted for an equivocal verdict.
    """
    description_map = f"map_from_arrays({string_array_literal(class_descriptions)}, {string_array_literal(class_descriptions.values())})"
    runner_up = (
        f"concat(' Runner-up: ', {_RUNNER_UP}, ' (', {_RUNNER_UP_PERCENT}, '%).')"
    )
    attack_score = f"concat(' (score ', {_ATTACK_PERCENT}, '%)')"
    return with_columns(
        predictions,
        multiclass_message=f"concat({description_map}[predicted_class_1], ' (confidence ', {_CLASS_PERCENT}, '%).', "
        f"coalesce({runner_up}, ''))",
        binary_message=f"concat('Verdict: ', verdict, coalesce({attack_score}, ''), '.')",
    )


def to_alerts(messages: DataFrame) -> DataFrame:
    """Unpivot the output of ``with_messages`` into two rows per window, each with a message and prediction details."""
    return messages.selectExpr(
        *WINDOW_KEY,
        f"""stack(2,
            1, '{CLASS_MODULE}', predicted_class_1, {_CLASS_PERCENT}, {_RUNNER_UP}, {_RUNNER_UP_PERCENT},
            multiclass_message,
            2, '{VERDICT_MODULE}', verdict, {_ATTACK_PERCENT}, NULL, NULL, binary_message
        ) AS (send_order, module, outcome, score_percent, runner_up, runner_up_percent, message)""",
    )


def to_log_records(messages: DataFrame, captures: DataFrame | None = None) -> DataFrame:
    """Format alerts as records for a log server to index. ``captures`` supplies the sensor for each capture.

    ``alert_id`` depends only on capture, window and module, so a receiver can distinguish a resent or
    updated alert from a new one.
    """
    alerts = to_alerts(messages)
    if captures is None:
        alerts_with_sensor = with_columns(alerts, sensor="''")
    else:
        alerts_with_sensor = null_safe_join(
            alerts, captures.select("capture_id", "sensor"), ["capture_id"], "left"
        )
    return alerts_with_sensor.select(
        *WINDOW_KEY,
        "module",
        "send_order",
        "outcome",
        *aliased_columns(
            host="coalesce(nullif(sensor, ''), 'unknown')",
            level=str(ALERT_LEVEL),
            alert_id="concat(capture_id, '/', unix_seconds(window_start), '/', send_order)",
            short_message="concat(module, ': ', message)",
        ),
    )
