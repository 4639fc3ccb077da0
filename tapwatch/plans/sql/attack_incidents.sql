WITH threats AS (
    SELECT *, epoch(window_start) / 30
        - row_number() OVER (PARTITION BY capture_id, predicted_class_1 ORDER BY window_start) AS run
    FROM $scored_windows
    WHERE predicted_class_1 != 'Regular_traffic'
)
SELECT capture_id, min(window_start) AS started_at, max(window_start) + INTERVAL 30 SECOND AS ended_at,
    predicted_class_1 AS threat_class, count(*) AS window_count,
    count(*) FILTER (verdict = 'attack') AS confirmed_windows,
    max(max_pred_val) AS peak_confidence, sum(all_packets_count)::BIGINT AS packet_count
FROM threats
GROUP BY capture_id, predicted_class_1, run
