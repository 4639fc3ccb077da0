SELECT capture_id, window_start, src_addr, dst_addr, count(DISTINCT dst_port) AS dst_ports,
    count(DISTINCT src_port) AS src_ports, count(*) AS packet_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM $windowed_packets
WHERE COLUMNS('_addr|_port') IS NOT NULL
GROUP BY ALL
HAVING dst_ports >= 20 AND dst_ports >= 5 * src_ports
