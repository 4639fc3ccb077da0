SELECT capture_id, window_start, all_packets_count, count(*) OVER history::INT AS history_windows,
    avg(all_packets_count) OVER history AS history_mean,
    coalesce(all_packets_count * history_windows > 3 * sum(all_packets_count) OVER history, false) AS is_spike
FROM $window_features
WINDOW history AS (PARTITION BY capture_id ORDER BY window_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
