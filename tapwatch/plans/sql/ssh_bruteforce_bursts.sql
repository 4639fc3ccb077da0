WITH paused AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY capture_id, src_addr, dst_addr ORDER BY ts) AS pause
    FROM packets
    WHERE protocol = 'SSH' AND dst_port = 22 AND COLUMNS('_addr|_port') IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause >= 30000000) OVER (PARTITION BY capture_id, src_addr, dst_addr ORDER BY ts) AS burst
    FROM paused
)
SELECT capture_id, src_addr, dst_addr, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT src_port) AS connections, count(*) AS packet_count
FROM numbered
GROUP BY capture_id, src_addr, dst_addr, burst
HAVING connections >= 5
