WITH samples AS $file_samples
SELECT file_id, line_no, window_start, label, predicted_class_1, predicted_class_2, max_pred_val, second_pred_val,
    binary_prediction, verdict
FROM $judged_samples
