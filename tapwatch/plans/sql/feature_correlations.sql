WITH numbers AS (FROM $baseline_values WHERE is_number)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM numbers AS a JOIN numbers AS b ON a.id = b.id AND a.feature < b.feature
GROUP BY ALL
