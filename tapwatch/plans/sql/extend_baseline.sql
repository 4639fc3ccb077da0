WITH known AS (
    SELECT window_start, label, COLUMNS('_count|_ratio|_sum|_mean'), COLUMNS('_protocols')[:5] FROM $baseline_samples
), offered AS (
    SELECT window_start, label, COLUMNS('_count|_ratio|_sum|_mean'), COLUMNS('_protocols')[:5] FROM $file_samples
    WHERE label IS NOT NULL
), tagged AS (
    SELECT label, 'before' AS stage FROM known
    UNION ALL SELECT label, 'offered' FROM offered
    UNION ALL SELECT label, 'added' FROM (FROM offered EXCEPT FROM known)
)
SELECT label, count(*) FILTER (stage = 'before') AS rows_before, count(*) FILTER (stage = 'offered') AS rows_offered,
    count(*) FILTER (stage = 'added') AS rows_added, rows_before + rows_added AS rows_after
FROM tagged
GROUP BY label
