-- Each model's input vector for each row of `samples`. Where `refit` is set, the row's group widens the range.
WITH manifest AS $manifest_lines, raw AS (
    SELECT grp, id, refit, model_name, input_no, coalesce(value, 0) AS x,
        coalesce(min_value, 0) AS known_low, coalesce(max_value, 0) AS known_high
    FROM samples
    CROSS JOIN manifest
    LEFT JOIN $feature_values USING (grp, id, feature)
    LEFT JOIN $baseline_bounds USING (feature)
), ranged AS (
    SELECT *,
        IF(refit, least(known_low, min(x) OVER own), known_low) AS low,
        IF(refit, greatest(known_high, max(x) OVER own), known_high) AS high
    FROM raw
    WINDOW own AS (PARTITION BY grp, model_name, input_no)
)
SELECT grp, id, model_name, list(((x - low) / IF(high = low, 1, high - low))::FLOAT ORDER BY input_no) AS inputs
FROM ranged
GROUP BY ALL
