WITH RECURSIVE reach AS (
    SELECT capture_id, src_addr AS addr, first_ts AS arrival, true AS scanning FROM $port_scan_sources
    UNION
    SELECT reach.capture_id, dst_addr, ts, false
    FROM reach JOIN packets ON packets.capture_id = reach.capture_id AND src_addr = addr AND ts >= arrival
    WHERE src_addr LIKE '172.20.1.%' AND dst_addr LIKE '172.20.1.%'
)
SELECT capture_id, addr, min(arrival) AS reached_at, bool_or(scanning) AS is_scanner
FROM reach
GROUP BY ALL
