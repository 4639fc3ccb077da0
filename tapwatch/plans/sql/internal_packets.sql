SELECT * EXCLUDE (received_at, window_start, internal), length < 100 AS is_small
FROM $windowed_packets
WHERE internal
