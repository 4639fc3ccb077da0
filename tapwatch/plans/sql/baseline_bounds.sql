WITH supplied AS $baseline_values
SELECT feature, min(coalesce(value, 0)) AS min_value, max(coalesce(value, 0)) AS max_value,
    min_value = max_value AS is_constant
FROM (SELECT DISTINCT feature FROM supplied)
CROSS JOIN (SELECT row_id AS id FROM baseline_windows)
LEFT JOIN supplied USING (feature, id)
GROUP BY feature
