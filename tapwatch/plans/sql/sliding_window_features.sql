WITH windowed AS (
    SELECT * REPLACE (time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(back) AS window_start)
    FROM $windowed_packets, (VALUES (0), (10), (20)) AS shifts (back)
), calendar AS (
    SELECT capture_id, unnest(generate_series(
        min(window_start) + INTERVAL 30 SECOND, max(window_start) - INTERVAL 30 SECOND, INTERVAL 10 SECOND
    )) AS window_start
    FROM $windowed_packets
    GROUP BY capture_id
)
SELECT * FROM $summarised_windows
