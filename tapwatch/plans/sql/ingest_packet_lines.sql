WITH parsed AS (
    SELECT *, string_split(line, ',') AS cells, strpos(cells[3], ' -> ') AS arrow,
        [IF(regexp_full_match(cell, '[0-9]{1,9}(\.0)?'), try_cast(cell AS DOUBLE)::INT, NULL) FOR cell IN cells]
            AS numbers
    FROM packet_lines
)
SELECT capture_id, line_no AS frame_no, try_cast(cells[1] || '+00' AS TIMESTAMPTZ) AS ts, cells[2] AS protocol,
    nullif(left(cells[3], arrow - 1), '') AS src_addr,
    nullif(substr(cells[3], arrow + 4), '') AS dst_addr,
    IF(numbers[4] <= 65535, numbers[4], NULL) AS src_port,
    IF(numbers[5] <= 65535, numbers[5], NULL) AS dst_port,
    numbers[6]::BIGINT AS length, nullif(cells[7], '') AS http_method, numbers[8] AS http_status
FROM parsed
WHERE len(cells) = 8 AND ts IS NOT NULL AND cells[2] != '' AND arrow > 0 AND numbers[6] IS NOT NULL
    AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
