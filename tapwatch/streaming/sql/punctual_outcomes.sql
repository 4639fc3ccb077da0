-- The two outcomes of every window, judged on the packets that met its deadline.
WITH windowed AS (
    FROM $windowed_packets
    WHERE received_at <= window_start + INTERVAL 150 SECOND
), calendar AS (SELECT DISTINCT capture_id, window_start FROM windowed),
samples AS (SELECT *, capture_id AS grp, window_start AS id, false AS refit FROM $summarised_windows)
SELECT capture_id, window_start, unnest([1, 2]) AS send_order, unnest([predicted_class_1, verdict]) AS outcome
FROM $judged_samples
