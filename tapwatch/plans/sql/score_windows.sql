WITH samples AS $live_samples, vectors AS $scaled_inputs
SELECT grp AS capture_id, id AS window_start, model_name, output_no, label, score
FROM $network_outputs LEFT JOIN threat_classes ON model_name = 'multiclass' AND class_no = output_no
