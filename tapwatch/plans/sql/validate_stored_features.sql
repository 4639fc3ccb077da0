SELECT row_id, feature, stored_value, coalesce(above / nullif(below, 0), 0) AS expected_value
FROM $baseline_samples, LATERAL (VALUES
    ('pairs_ratio', pairs_ratio, internal_pairs_count, all_pairs_count),
    ('ports_ratio', ports_ratio, all_dst_ports_count, all_src_ports_count),
    ('dst_src_address_ratio', dst_src_address_ratio, all_dst_add_count, all_src_add_count),
    ('packet_count_ratio', packet_count_ratio, internal_packets_count, all_packets_count),
    ('packet_sum_ratio', packet_sum_ratio, internal_packets_sum, all_packets_sum),
    ('small_packet_ratio', small_packet_ratio, all_small_packet_count, all_packets_count),
    ('arp_packet_ratio', arp_packet_ratio, arp_count, all_packets_count),
    ('tcp_packet_ratio', tcp_packet_ratio, internal_tcp_count, internal_packets_count),
    ('ssh_packet_ratio', ssh_packet_ratio, ssh_count, all_packets_count),
    ('all_packets_mean', all_packets_mean, all_packets_sum, all_packets_count),
    ('internal_packets_mean', internal_packets_mean, internal_packets_sum, internal_packets_count),
    ('avg_packet_count_per_pair', avg_packet_count_per_pair, internal_packets_count, internal_pairs_count)
) AS checks (feature, stored_value, above, below)
WHERE abs(stored_value - expected_value) > 1e-9 * greatest(1, abs(expected_value))
