WITH trials AS (
    SELECT threshold_percent::INT AS threshold_percent, label != 'Regular_traffic' AS positive,
        binary_prediction > threshold_percent / 100 AS flagged
    FROM range(101) AS thresholds (threshold_percent) LEFT JOIN $score_baseline ON disputed IS NOT NULL
)
SELECT threshold_percent,
    count(*) FILTER (flagged AND positive) AS true_positives,
    count(*) FILTER (flagged AND NOT positive) AS false_positives,
    count(*) FILTER (NOT flagged AND positive) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT positive) AS true_negatives,
    true_positives / nullif(true_positives + false_negatives, 0) AS detection_rate,
    false_positives / nullif(false_positives + true_negatives, 0) AS false_alarm_rate,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision
FROM trials
GROUP BY threshold_percent
