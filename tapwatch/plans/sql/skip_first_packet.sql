SELECT * EXCLUDE (received_at) FROM packets QUALIFY frame_no > min(frame_no) OVER (PARTITION BY capture_id)
