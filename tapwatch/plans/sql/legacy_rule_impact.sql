WITH loose AS (
    WITH windowed AS (
        SELECT * REPLACE (
            internal OR coalesce(src_addr LIKE '172.20.1.%' AND dst_addr LIKE '172.20.1_%', false) AS internal
        )
        FROM $windowed_packets
    ), calendar AS $complete_windows,
    samples AS (SELECT *, capture_id AS grp, window_start AS id, true AS refit FROM $summarised_windows)
    SELECT 'loose_subnet' AS variant_name, grp, id, predicted_class_1, verdict FROM $judged_samples
), blind AS (
    WITH samples AS $live_samples,
    quoting AS (
        SELECT model_name, list(is_quoted ORDER BY input_no) AS quoted FROM $manifest_lines GROUP BY model_name
    ), vectors AS (
        SELECT grp, id, model_name, list_transform(inputs, lambda x, i: IF(quoted[i], 0, x)) AS inputs
        FROM $scaled_inputs JOIN quoting USING (model_name)
    )
    SELECT 'quoted_names', grp, id, predicted_class_1, verdict FROM $judged_vectors
)
SELECT variant_name, capture_id, count(*) AS window_count,
    count(*) FILTER (w.predicted_class_1 != other.predicted_class_1) AS class_changes,
    count(*) FILTER (w.verdict != other.verdict) AS verdict_changes,
    count(*) FILTER (w.verdict = 'attack' AND other.verdict != 'attack') AS lost_attacks
FROM $scored_windows AS w JOIN (FROM loose UNION ALL FROM blind) AS other USING (grp, id)
GROUP BY ALL
