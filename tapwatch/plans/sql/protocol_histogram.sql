SELECT capture_id, window_start, protocol, count(*) AS packet_count,
    packet_count / sum(packet_count) OVER whole AS packet_share,
    count(*) FILTER (internal) AS internal_count,
    rank() OVER (whole ORDER BY packet_count DESC, protocol)::INT AS all_rank,
    IF(internal_count > 0, rank() OVER (whole ORDER BY internal_count DESC, protocol), NULL)::INT AS internal_rank
FROM $windowed_packets
GROUP BY capture_id, window_start, protocol
WINDOW whole AS (PARTITION BY capture_id, window_start)
