SELECT capture_id,
    CASE WHEN count(window_start) > 0 THEN 'scored'
        WHEN capture_id IN (SELECT capture_id FROM packets) THEN 'too_short' ELSE 'no_packets' END AS status,
    count(window_start) AS window_count,
    count(*) FILTER (predicted_class_1 != 'Regular_traffic') AS threat_windows,
    count(*) FILTER (verdict = 'attack') AS attack_windows,
    max(binary_prediction) AS max_attack_score
FROM (SELECT capture_id FROM captures UNION SELECT capture_id FROM packets)
LEFT JOIN $detect_threats USING (capture_id)
GROUP BY capture_id
