SELECT sensor, count(*) AS quiet_windows, count(*) FILTER (predicted_class_1 != 'Regular_traffic') AS class_alarms,
    count(*) FILTER (verdict = 'attack') AS binary_alarms, avg(flagged::INT) AS false_alarm_rate
FROM $scored_windows AS w LEFT JOIN captures USING (capture_id)
WHERE NOT EXISTS (
    FROM $usable_runs AS run
    WHERE run.capture_id = w.capture_id AND window_start < ended_at AND window_start + INTERVAL 30 SECOND > started_at
)
GROUP BY sensor
