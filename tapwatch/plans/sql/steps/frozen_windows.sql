-- The same windows, scaled by the baseline alone.
WITH samples AS (SELECT * REPLACE (false AS refit) FROM $live_samples)
SELECT * FROM $judged_samples
