-- What each of a window's two alerts says, apart from its wording.
WITH predictions AS $detect_threats
SELECT capture_id, window_start, 'Threat detection module' AS module, predicted_class_1 AS outcome,
    round(max_pred_val * 100, 2) AS score_percent,
    IF(max_pred_val = 1, NULL, predicted_class_2) AS runner_up,
    IF(max_pred_val = 1, NULL, round(second_pred_val * 100, 2)) AS runner_up_percent
FROM predictions
UNION ALL
SELECT capture_id, window_start, 'Unknown threat detection module', verdict,
    IF(verdict = 'equivocal', NULL, round(binary_prediction * 100, 2)), NULL, NULL
FROM predictions
