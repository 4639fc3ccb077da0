SELECT run_id, run.capture_id, label, count(window_start) AS window_count,
    count(*) FILTER (predicted_class_1 = label) AS named_windows, count(*) FILTER (flagged) AS flagged_windows,
    (epoch_us(min(window_start) FILTER (flagged)) + 30000000 - epoch_us(started_at)) / 1e6 AS delay_seconds
FROM $usable_runs AS run
LEFT JOIN $scored_windows AS w
    ON w.capture_id = run.capture_id AND window_start < ended_at AND window_start + INTERVAL 30 SECOND > started_at
GROUP BY run_id, run.capture_id, label, started_at
