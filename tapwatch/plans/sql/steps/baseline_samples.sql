WITH stored AS (SELECT *, 0 AS grp, row_id AS id, false AS refit FROM baseline_windows)
SELECT * FROM $prepared_rows
