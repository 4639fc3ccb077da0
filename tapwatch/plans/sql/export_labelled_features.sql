SELECT capture_id, window_start, row_number() OVER (PARTITION BY capture_id ORDER BY window_start) - 1 AS row_index,
    COLUMNS('_count|_ratio|_sum|_mean'),
    concat('[', array_to_string(['''' || p || '''' FOR p IN top_5_protocols], ', '), ']') AS top_5_protocols,
    concat('[', array_to_string(['''' || p || '''' FOR p IN top_5_internal_protocols], ', '), ']')
        AS top_5_internal_protocols,
    coalesce((
        SELECT label FROM $usable_runs AS run
        WHERE run.capture_id = w.capture_id
            AND started_at < window_start + INTERVAL 30 SECOND AND ended_at > window_start
        ORDER BY epoch_us(greatest(started_at, window_start))
            - epoch_us(least(ended_at, window_start + INTERVAL 30 SECOND)), run_id
        LIMIT 1
    ), 'Regular_traffic') AS label
FROM $window_features AS w
