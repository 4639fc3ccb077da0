WITH frames AS (
    SELECT *, lag(ts) OVER (PARTITION BY capture_id ORDER BY frame_no) AS previous_ts
    FROM (SELECT *, count(*) AS copies FROM $windowed_packets GROUP BY ALL)
)
SELECT capture_id, sum(copies)::BIGINT AS row_count, row_count - count(*) AS repeated_rows,
    max(frame_no) - min(frame_no) + 1 - count(*) AS missing_frames,
    count(*) FILTER (ts < previous_ts) AS backward_steps,
    count(*) FILTER (src_addr IS NULL OR dst_addr IS NULL) AS addressless_frames,
    min(ts) AS first_ts, max(ts) AS last_ts,
    greatest(date_diff('second', min(window_start), max(window_start)) // 30 - 1, 0) AS complete_windows,
    complete_windows - greatest(count(DISTINCT window_start) - 2, 0) AS silent_windows
FROM frames
GROUP BY capture_id
