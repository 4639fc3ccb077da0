WITH paused AS (
    SELECT *, least(src_addr, dst_addr) AS addr_a, greatest(src_addr, dst_addr) AS addr_b,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY capture_id, addr_a, addr_b ORDER BY ts) AS pause
    FROM packets
    WHERE src_addr IS NOT NULL AND dst_addr IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30000000) OVER (PARTITION BY capture_id, addr_a, addr_b ORDER BY ts) AS talk
    FROM paused
)
SELECT capture_id, addr_a, addr_b, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS packet_count,
    count(*) FILTER (src_addr = addr_a) AS packets_from_a, sum(length)::BIGINT AS byte_count
FROM numbered
GROUP BY capture_id, addr_a, addr_b, talk
