WITH samples AS $baseline_samples SELECT * FROM $feature_values
