WITH stored AS (SELECT *, file_id AS grp, line_no AS id, true AS refit FROM $stored_windows)
SELECT * FROM $prepared_rows
