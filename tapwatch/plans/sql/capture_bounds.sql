SELECT grp AS capture_id, feature,
    least(min(value), min(known.min_value)) AS min_value,
    greatest(max(value), max(known.max_value)) AS max_value,
    count(*) FILTER (known.min_value - value > 1e-9) AS windows_below,
    count(*) FILTER (value - known.max_value > 1e-9) AS windows_above
FROM $live_values LEFT JOIN $baseline_bounds AS known USING (feature)
WHERE is_number
GROUP BY ALL
