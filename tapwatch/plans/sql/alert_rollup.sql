SELECT sensor, time_bucket(INTERVAL 3600 SECOND, window_start) AS hour_start, predicted_class_1,
    count(*) AS window_count, count(DISTINCT capture_id) AS capture_count,
    count(*) FILTER (verdict = 'attack') AS attack_windows,
    count(*) FILTER (verdict = 'equivocal') AS equivocal_windows,
    count(*) FILTER (verdict = 'normal') AS normal_windows,
    avg(max_pred_val) AS mean_confidence, max(window_start) AS last_window
FROM $scored_windows LEFT JOIN captures USING (capture_id)
GROUP BY ALL
