SELECT sensor, src_addr, dst_addr, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS packet_count,
    sum(length)::BIGINT AS byte_count
FROM $windowed_packets LEFT JOIN captures USING (capture_id)
WHERE internal AND src_addr IS NOT NULL AND dst_addr IS NOT NULL
GROUP BY ALL
