WITH samples AS $live_samples
SELECT grp AS capture_id, id AS window_start, model_name, inputs FROM $scaled_inputs
