WITH stored AS (
    SELECT 'baseline' AS origin, label, COLUMNS('_count|_ratio|_sum|_mean') FROM baseline_windows
    UNION ALL
    SELECT 'file', label, COLUMNS('_count|_ratio|_sum|_mean') FROM $stored_windows
), cells AS (
    SELECT *, IF(isfinite(cell), cell, 0) AS value
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('_count|_ratio|_sum|_mean')))
)
SELECT origin, label, feature, count(*) AS row_count, count(*) FILTER (isfinite(cell) IS NOT TRUE) AS missing_rows,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value
FROM cells
GROUP BY ALL
