SELECT capture_id, count(*) AS window_count,
    count(*) FILTER (refitted.predicted_class_1 != frozen.predicted_class_1) AS class_changes,
    count(*) FILTER (refitted.verdict != frozen.verdict) AS verdict_changes,
    avg(refitted.binary_prediction) AS mean_refitted_score, avg(frozen.binary_prediction) AS mean_frozen_score
FROM $scored_windows AS refitted JOIN $frozen_windows AS frozen USING (capture_id, window_start)
GROUP BY capture_id
