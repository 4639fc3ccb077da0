WITH observed AS (
    SELECT feature, value, false AS live FROM $baseline_values
    WHERE is_number AND id IN (SELECT row_id FROM baseline_windows WHERE label = 'Regular_traffic')
    UNION ALL
    SELECT feature, value, true FROM $live_values WHERE is_number
), shares AS (
    SELECT *,
        count(*) FILTER (live) OVER up_to / nullif(count(*) FILTER (live) OVER whole, 0)
        - count(*) FILTER (NOT live) OVER up_to / nullif(count(*) FILTER (NOT live) OVER whole, 0) AS gap
    FROM observed
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value::FLOAT)
)
SELECT feature, avg(value) FILTER (NOT live) AS baseline_mean, avg(value) FILTER (live) AS live_mean,
    max(abs(gap)) AS ks_distance
FROM shares
GROUP BY feature
