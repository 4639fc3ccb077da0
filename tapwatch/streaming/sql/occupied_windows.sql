WITH windowed AS $windowed_packets, calendar AS (
    SELECT DISTINCT capture_id, window_start,
        window_start IN (min(window_start) OVER capture, max(window_start) OVER capture) AS is_edge
    FROM windowed
    WINDOW capture AS (PARTITION BY capture_id)
)
SELECT * FROM $summarised_windows
