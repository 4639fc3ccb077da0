SELECT capture_id, window_start, predicted_class_1, predicted_class_2, max_pred_val, second_pred_val,
    binary_prediction, verdict
FROM $scored_windows
