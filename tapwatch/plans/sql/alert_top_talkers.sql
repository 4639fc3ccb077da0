SELECT capture_id, window_start,
    rank() OVER (PARTITION BY capture_id, window_start ORDER BY count(*) DESC, src_addr, dst_addr)::INT AS talker_rank,
    predicted_class_1, verdict, src_addr, dst_addr, count(*) AS packet_count, sum(length)::BIGINT AS byte_count,
    count(*) / all_packets_count AS packet_share
FROM $scored_windows JOIN $windowed_packets USING (capture_id, window_start)
WHERE flagged AND src_addr IS NOT NULL AND dst_addr IS NOT NULL
GROUP BY capture_id, window_start, predicted_class_1, verdict, all_packets_count, src_addr, dst_addr
QUALIFY talker_rank <= 3
