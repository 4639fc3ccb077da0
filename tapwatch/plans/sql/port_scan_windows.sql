SELECT capture_id, window_start,
    row_number() OVER (ORDER BY all_dst_ports_count DESC, capture_id, window_start)::INT AS scan_rank,
    all_dst_ports_count, all_src_ports_count, ports_ratio, all_packets_count, small_packet_ratio, packet_count_ratio
FROM $window_features
QUALIFY scan_rank <= 25
