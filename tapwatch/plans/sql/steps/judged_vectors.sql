-- The prediction columns for each sample in `vectors`.
WITH judged AS (
    SELECT grp, id,
        list({label: label, score: round_even(score * 100, 0) / 100} ORDER BY round_even(score * 100, 0) DESC, class_no)
            FILTER (model_name = 'multiclass') AS ranked,
        max(score) FILTER (model_name = 'binary') AS binary_prediction
    FROM $network_outputs JOIN threat_classes ON class_no = output_no
    GROUP BY ALL
)
SELECT grp, id, ranked[1].label AS predicted_class_1, ranked[2].label AS predicted_class_2,
    ranked[1].score AS max_pred_val, ranked[2].score AS second_pred_val, binary_prediction,
    CASE WHEN binary_prediction < 0.48 THEN 'normal' WHEN binary_prediction > 0.52 THEN 'attack' ELSE 'equivocal' END
        AS verdict
FROM judged
