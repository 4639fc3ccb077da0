SELECT label, predicted_class_1, verdict, coalesce(label IN (SELECT label FROM threat_classes), false) AS is_known,
    count(*) AS window_count, count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share,
    avg(max_pred_val) AS mean_confidence, avg(binary_prediction) AS mean_attack_score
FROM $stored_window_predictions
GROUP BY label, predicted_class_1, verdict
