-- The labelled windows in the well-formed lines of the feature CSV files.
WITH lines AS (
    SELECT file_id, line_no,
        [nullif(IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"?)*[^,]*)', 1)] AS cells,
        [try_cast(cell AS DOUBLE) FOR cell IN cells[3:35]] AS numbers
    FROM feature_files, unnest(regexp_split_to_array(content, '\r?\n')) WITH ORDINALITY AS split (line, line_no)
    WHERE line != '' AND line NOT LIKE ',Date,%'
)
SELECT file_id, line_no, try_cast(cells[2] || '+00' AS TIMESTAMPTZ) AS window_start,
    numbers[1] AS all_pairs_count,
    numbers[2] AS internal_pairs_count,
    numbers[3] AS pairs_ratio,
    numbers[4] AS all_src_add_count,
    numbers[5] AS all_dst_add_count,
    numbers[6] AS all_src_ports_count,
    numbers[7] AS all_dst_ports_count,
    numbers[8] AS ports_ratio,
    numbers[9] AS all_packets_sum,
    numbers[10] AS internal_packets_sum,
    numbers[11] AS all_packets_count,
    numbers[12] AS all_small_packet_count,
    numbers[13] AS internal_packets_count,
    numbers[14] AS arp_count,
    numbers[15] AS internal_tcp_count,
    numbers[16] AS ssh_count,
    numbers[17] AS http_5xx_count,
    numbers[18] AS http_4xx_count,
    numbers[19] AS other_http_count,
    numbers[20] AS dst_src_address_ratio,
    numbers[21] AS packet_count_ratio,
    numbers[22] AS packet_sum_ratio,
    numbers[23] AS small_packet_ratio,
    numbers[24] AS arp_packet_ratio,
    numbers[25] AS tcp_packet_ratio,
    numbers[26] AS ssh_packet_ratio,
    numbers[27] AS all_packets_mean,
    numbers[28] AS internal_packets_mean,
    numbers[29] AS avg_packet_count_per_src_add,
    numbers[30] AS avg_packet_count_per_dst_add,
    numbers[31] AS avg_packet_count_per_src_port,
    numbers[32] AS avg_packet_count_per_dst_port,
    numbers[33] AS avg_packet_count_per_pair,
    cells[36] AS top_5_protocols, cells[37] AS top_5_internal_protocols, cells[38] AS label
FROM lines
WHERE len(cells) = 38
    AND (cells[2] IS NULL OR strftime(try_cast(cells[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cells[2])
    AND list_bool_and([
        cell IS NULL OR coalesce(
            regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE)), false
        ) FOR cell IN cells[3:35]
    ])
