WITH mentions AS (
    SELECT feature, 'baseline' AS origin, NULL AS model_name FROM $baseline_values WHERE NOT is_number
    UNION ALL
    SELECT feature, 'live', NULL FROM $live_values WHERE NOT is_number
    UNION ALL
    SELECT feature, 'model', model_name FROM $manifest_lines WHERE regexp_matches(feature, '^(i_)?protocol_[1-5]_')
)
SELECT feature AS indicator,
    count(*) FILTER (origin = 'baseline') AS baseline_rows,
    count(*) FILTER (origin = 'live') AS live_windows,
    count(DISTINCT model_name)::INT AS model_count,
    IF(live_windows > 0, IF(baseline_rows > 0, 'both', 'new'), IF(baseline_rows > 0, 'gone', 'never')) AS status
FROM mentions
GROUP BY feature
