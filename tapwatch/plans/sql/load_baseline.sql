WITH samples AS $baseline_samples
SELECT row_id, label, COLUMNS('_count|_ratio|_sum|_mean'), list(indicator ORDER BY place) AS indicators
FROM $filled_slots
GROUP BY ALL
