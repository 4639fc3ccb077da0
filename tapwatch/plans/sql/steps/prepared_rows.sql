-- The rows of `stored` with missing numbers as 0 and their lists parsed.
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '_count|_ratio|_sum|_mean|_protocols')),
    (CASE WHEN isfinite(COLUMNS('_count|_ratio|_sum|_mean')) THEN COLUMNS('_count|_ratio|_sum|_mean') ELSE 0 END),
    regexp_extract_all(coalesce(COLUMNS('_protocols'), ''), '[^\[\]'', \t\n\r\f\v]+')
FROM stored
