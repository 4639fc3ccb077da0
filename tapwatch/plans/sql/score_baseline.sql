WITH samples AS $baseline_samples
SELECT row_id, label, predicted_class_1, predicted_class_2, max_pred_val, second_pred_val, binary_prediction, verdict,
    CASE WHEN label IN (SELECT label FROM threat_classes) THEN label != predicted_class_1 END AS disputed
FROM $judged_samples
