WITH samples AS (FROM $baseline_samples WHERE label IN (SELECT label FROM threat_classes)),
supplied AS $feature_values,
dense AS (
    SELECT feature, label, coalesce(value, 0) AS x
    FROM (SELECT DISTINCT feature FROM supplied) CROSS JOIN samples LEFT JOIN supplied USING (feature, id)
), means AS (
    SELECT feature, x, avg(x) OVER (PARTITION BY feature, label) AS class_mean,
        avg(x) OVER (PARTITION BY feature, label = 'Regular_traffic') AS attack_mean
    FROM dense
), scores AS (
    SELECT feature,
        IF(min(x) = max(x), 0, round(var_pop(class_mean) / var_pop(x), 8)) AS class_score,
        IF(min(x) = max(x), 0, round(var_pop(attack_mean) / var_pop(x), 8)) AS attack_score,
        rank() OVER (ORDER BY class_score DESC, feature) AS place
    FROM means
    GROUP BY feature
), ranked AS (
    SELECT *, rank() OVER (ORDER BY place > 71, attack_score DESC, feature) AS binary_place FROM scores
)
SELECT feature, class_score, attack_score, IF(place <= 71, place, NULL)::INT AS multiclass_input_no,
    IF(binary_place <= 40, binary_place, NULL)::INT AS binary_input_no
FROM ranked
