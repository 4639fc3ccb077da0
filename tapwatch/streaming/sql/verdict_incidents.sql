WITH ordered AS (
    SELECT capture_id, window_start, verdict, binary_prediction,
        count(*) FILTER (verdict = 'normal') OVER (
            PARTITION BY capture_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS closings
    FROM $frozen_windows
    WHERE all_packets_count > 0
)
SELECT capture_id, min(window_start) FILTER (verdict = 'attack') AS opened_at,
    max(window_start) FILTER (verdict = 'normal') AS closed_at, count(*) FILTER (verdict = 'attack') AS attack_windows,
    max(binary_prediction) AS peak_score
FROM ordered
GROUP BY capture_id, closings
HAVING attack_windows > 0
