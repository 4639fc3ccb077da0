SELECT capture_id, window_start,
    count(*) FILTER (received_at <= window_start + INTERVAL 150 SECOND) AS on_time_frames,
    count(*) - on_time_frames AS late_frames, max(epoch_us(received_at) - epoch_us(ts)) AS max_delay_micros
FROM (SELECT DISTINCT * FROM $windowed_packets)
GROUP BY capture_id, window_start
