SELECT DISTINCT * EXCLUDE (received_at),
    dense_rank() OVER (PARTITION BY capture_id ORDER BY frame_no)::INT AS packet_rank
FROM packets
QUALIFY packet_rank <= 10
