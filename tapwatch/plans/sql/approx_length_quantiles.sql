SELECT sensor, protocol, count(*) AS packet_count, min(length) AS min_length, max(length) AS max_length,
    count(*) FILTER (length < 100) AS small_count,
    quantile_disc(length, 0.5) AS p50, quantile_disc(length, 0.9) AS p90, quantile_disc(length, 0.99) AS p99
FROM packets LEFT JOIN captures USING (capture_id)
GROUP BY ALL
