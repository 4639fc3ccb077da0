-- Input number 0 stands for the unchanged vector.
WITH samples AS $baseline_samples, vectors AS (
    SELECT blank AS grp, id, model_name, list_transform(inputs, lambda x, i: IF(i = blank, 0, x)) AS inputs
    FROM (SELECT *, unnest(range(len(inputs) + 1)) AS blank FROM $scaled_inputs)
), judged AS $judged_vectors
SELECT model_name, input_no, feature,
    count(*) FILTER (IF(
        model_name = 'binary', whole.verdict != blanked.verdict, whole.predicted_class_1 != blanked.predicted_class_1
    )) AS changed_rows,
    changed_rows / count(*) AS changed_share
FROM $manifest_lines
JOIN judged AS blanked ON blanked.grp = input_no
JOIN judged AS whole ON whole.grp = 0 AND whole.id = blanked.id
GROUP BY model_name, input_no, feature
