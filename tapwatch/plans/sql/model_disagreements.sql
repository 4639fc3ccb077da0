SELECT capture_id, window_start, IF(verdict = 'attack', 'unknown_threat', 'unconfirmed_threat') AS disagreement,
    predicted_class_1, predicted_class_2, max_pred_val, second_pred_val, binary_prediction, verdict,
    all_packets_count, top_5_internal_protocols
FROM $scored_windows
WHERE verdict = IF(predicted_class_1 = 'Regular_traffic', 'attack', 'normal')
