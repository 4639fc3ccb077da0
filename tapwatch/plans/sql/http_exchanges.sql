SELECT response.capture_id, response.frame_no, response.ts, response.dst_addr AS client_addr,
    response.src_addr AS server_addr, response.http_status, request.frame_no AS request_frame_no, request.http_method,
    epoch_us(response.ts) - epoch_us(request.ts) AS delay_micros
FROM (FROM packets WHERE http_status IS NOT NULL) AS response
LEFT JOIN (FROM packets WHERE http_method != '') AS request
    ON request.capture_id = response.capture_id AND request.ts <= response.ts
    AND request.src_addr = response.dst_addr AND request.src_port = response.dst_port
    AND request.dst_addr = response.src_addr AND request.dst_port = response.src_port
QUALIFY row_number() OVER (
    PARTITION BY response.capture_id, response.frame_no ORDER BY request.ts DESC, request.frame_no DESC
) = 1
