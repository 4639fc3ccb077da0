WITH contacts AS (SELECT DISTINCT capture_id, window_start, src_addr, dst_addr FROM $windowed_packets)
SELECT probe.capture_id, probe.window_start, probe.src_addr, count(*) AS target_count,
    count(*) FILTER (answer.src_addr IS NULL) AS silent_targets
FROM contacts AS probe
LEFT JOIN contacts AS answer ON answer.capture_id = probe.capture_id AND answer.window_start = probe.window_start
    AND answer.src_addr = probe.dst_addr AND answer.dst_addr = probe.src_addr
WHERE probe.dst_addr LIKE '172.20.1.%' AND probe.dst_addr != probe.src_addr
GROUP BY ALL
HAVING target_count >= 10
