WITH scored AS (SELECT label, round(binary_prediction, 6) AS score FROM $stored_window_predictions),
regular AS (SELECT score FROM scored WHERE label = 'Regular_traffic')
SELECT label, count(*) AS attack_rows, (SELECT count(*) FROM regular) AS regular_rows,
    avg((SELECT avg((sign(scored.score - regular.score) + 1) / 2) FROM regular)) AS auc
FROM scored
WHERE label != 'Regular_traffic'
GROUP BY label
