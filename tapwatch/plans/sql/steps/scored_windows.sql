-- Every complete window with its features and its prediction.
WITH samples AS $live_samples
SELECT *, predicted_class_1 != 'Regular_traffic' OR verdict = 'attack' AS flagged FROM $judged_samples
