SELECT capture_id, frame_no, sniff_time AS ts,
    upper(IF(upper(layers[-1]) LIKE 'DATA%', layers[-2], layers[-1])) AS protocol,
    nullif(frame.src_addr, '') AS src_addr,
    nullif(frame.dst_addr, '') AS dst_addr,
    IF(numbers[1] <= 65535, numbers[1], NULL) AS src_port,
    IF(numbers[2] <= 65535, numbers[2], NULL) AS dst_port,
    numbers[3]::BIGINT AS length,
    nullif(http.request_method, '') AS http_method,
    numbers[4] AS http_status,
    concat(frame.src_addr, ' -> ', frame.dst_addr) AS pair
FROM (
    SELECT *, [
        IF(regexp_full_match(cell, '[0-9]{1,9}(\.0)?'), try_cast(cell AS DOUBLE)::INT, NULL) FOR cell IN [
            IF(tcp IS NULL, udp.srcport, tcp.srcport), IF(tcp IS NULL, udp.dstport, tcp.dstport), length,
            http.response_code
        ]
    ] AS numbers
    FROM dissected_frames
) AS frame
WHERE sniff_time IS NOT NULL AND numbers[3] IS NOT NULL AND protocol != ''
