WITH samples AS $live_samples SELECT * FROM $feature_values
