SELECT capture_id, window_start, src_addr, dst_addr, protocol, concat(src_addr, ' -> ', dst_addr) AS pair,
    internal AS is_internal, count(*) AS packet_count, sum(length)::BIGINT AS byte_count
FROM $windowed_packets
GROUP BY ALL
