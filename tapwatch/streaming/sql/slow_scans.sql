SELECT capture_id, src_addr, dst_addr, count(*) AS dst_ports, min(seen) AS first_ts,
    list(seen ORDER BY seen)[50] AS crossed_at
FROM (SELECT capture_id, src_addr, dst_addr, dst_port, min(ts) AS seen FROM packets GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING dst_ports >= 50
