-- The 30-second windows of `windowed` strictly between each capture's first and last.
SELECT capture_id,
    unnest(range(min(window_start) + INTERVAL 30 SECOND, max(window_start), INTERVAL 30 SECOND)) AS window_start
FROM windowed
GROUP BY capture_id
