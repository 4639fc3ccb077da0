SELECT truth.label, guess.label AS predicted_class_1, count(row_id) AS window_count,
    window_count / nullif(sum(window_count) OVER (PARTITION BY truth.label), 0) AS label_share,
    window_count / nullif(sum(window_count) OVER (PARTITION BY guess.label), 0) AS predicted_share
FROM threat_classes AS truth
CROSS JOIN threat_classes AS guess
LEFT JOIN $score_baseline AS scored ON scored.label = truth.label AND scored.predicted_class_1 = guess.label
GROUP BY truth.label, guess.label
