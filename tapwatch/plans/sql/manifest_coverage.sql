WITH known AS $baseline_values, live AS $live_values
SELECT model_name, input_no, feature,
    (SELECT count(*) FROM known WHERE known.feature = line.feature AND value != 0) AS baseline_rows,
    (SELECT count(*) FROM live WHERE live.feature = line.feature AND value != 0) AS live_windows,
    feature NOT IN (SELECT feature FROM known WHERE value != 0 UNION SELECT feature FROM live WHERE value != 0)
        AS always_zero
FROM $manifest_lines AS line
