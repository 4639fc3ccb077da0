WITH windowed AS (
    SELECT * REPLACE (time_bucket(to_seconds(window_seconds), ts) AS window_start)
    FROM $windowed_packets, (VALUES (10), (30), (60), (300)) AS lengths (window_seconds)
), calendar AS (
    SELECT window_seconds, capture_id,
        unnest(range(min(window_start), max(window_start), to_seconds(window_seconds))[2:]) AS window_start
    FROM windowed
    GROUP BY window_seconds, capture_id
)
SELECT * FROM $summarised_windows
