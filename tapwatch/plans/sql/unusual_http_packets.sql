SELECT * EXCLUDE (received_at), '5xx' AS reason FROM packets WHERE http_status BETWEEN 500 AND 599
UNION ALL
SELECT * EXCLUDE (received_at), '4xx' FROM packets WHERE http_status BETWEEN 400 AND 499
UNION ALL
SELECT * EXCLUDE (received_at), 'other_method' FROM packets WHERE http_method NOT IN ('', 'GET', 'POST')
