SELECT (3 - grouping(sensor) - grouping(hour_start) - grouping(protocol))::INT AS depth, sensor, hour_start, protocol,
    count(*) AS packet_count, sum(length)::BIGINT AS byte_count, avg(length) AS mean_length,
    count(*) FILTER (internal) AS internal_count, count(*) FILTER (length < 100) AS small_count
FROM (SELECT *, time_bucket(INTERVAL 3600 SECOND, ts) AS hour_start FROM $windowed_packets)
LEFT JOIN captures USING (capture_id)
GROUP BY ROLLUP (sensor, hour_start, protocol)
