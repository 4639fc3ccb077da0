-- The features of each row of `calendar`, from the packets in `windowed`.
WITH counts AS (
    SELECT calendar.*,
        count(DISTINCT [src_addr, dst_addr]) FILTER (ts IS NOT NULL) AS all_pairs_count,
        count(DISTINCT [src_addr, dst_addr]) FILTER (internal) AS internal_pairs_count,
        internal_pairs_count / nullif(all_pairs_count, 0) AS pairs_ratio,
        count(DISTINCT [src_addr]) FILTER (ts IS NOT NULL) AS all_src_add_count,
        count(DISTINCT [dst_addr]) FILTER (ts IS NOT NULL) AS all_dst_add_count,
        count(DISTINCT [src_port]) FILTER (ts IS NOT NULL) AS all_src_ports_count,
        count(DISTINCT [dst_port]) FILTER (ts IS NOT NULL) AS all_dst_ports_count,
        all_dst_ports_count / nullif(all_src_ports_count, 0) AS ports_ratio,
        coalesce(sum(length), 0)::BIGINT AS all_packets_sum,
        coalesce(sum(length) FILTER (internal), 0)::BIGINT AS internal_packets_sum,
        count(ts) AS all_packets_count,
        count(*) FILTER (length < 100) AS all_small_packet_count,
        count(*) FILTER (internal) AS internal_packets_count,
        count(*) FILTER (protocol = 'ARP') AS arp_count,
        count(*) FILTER (internal AND protocol = 'TCP') AS internal_tcp_count,
        count(*) FILTER (protocol = 'SSH') AS ssh_count,
        count(*) FILTER (http_status BETWEEN 500 AND 599) AS http_5xx_count,
        count(*) FILTER (http_status BETWEEN 400 AND 499) AS http_4xx_count,
        count(*) FILTER (http_method NOT IN ('', 'GET', 'POST')) AS other_http_count,
        all_dst_add_count / nullif(all_src_add_count, 0) AS dst_src_address_ratio,
        internal_packets_count / nullif(all_packets_count, 0) AS packet_count_ratio,
        internal_packets_sum / nullif(all_packets_sum, 0) AS packet_sum_ratio,
        all_small_packet_count / nullif(all_packets_count, 0) AS small_packet_ratio,
        arp_count / nullif(all_packets_count, 0) AS arp_packet_ratio,
        internal_tcp_count / nullif(internal_packets_count, 0) AS tcp_packet_ratio,
        ssh_count / nullif(all_packets_count, 0) AS ssh_packet_ratio,
        all_packets_sum / nullif(all_packets_count, 0) AS all_packets_mean,
        internal_packets_sum / nullif(internal_packets_count, 0) AS internal_packets_mean,
        internal_packets_count / nullif(count(DISTINCT [src_addr]) FILTER (internal), 0)
            AS avg_packet_count_per_src_add,
        internal_packets_count / nullif(count(DISTINCT [dst_addr]) FILTER (internal), 0)
            AS avg_packet_count_per_dst_add,
        count(src_port) FILTER (internal) / nullif(count(DISTINCT src_port) FILTER (internal), 0)
            AS avg_packet_count_per_src_port,
        count(dst_port) FILTER (internal) / nullif(count(DISTINCT dst_port) FILTER (internal), 0)
            AS avg_packet_count_per_dst_port,
        internal_packets_count / nullif(internal_pairs_count, 0) AS avg_packet_count_per_pair,
        coalesce(map_entries(histogram(protocol)), []) AS mix,
        coalesce(map_entries(histogram(protocol) FILTER (internal)), []) AS internal_mix
    FROM calendar NATURAL LEFT JOIN windowed
    GROUP BY ALL
)
SELECT * EXCLUDE (mix, internal_mix),
    [e.name FOR e IN list_sort([{n: -m.value::BIGINT, name: m.key} FOR m IN mix])[:5]] AS top_5_protocols,
    [e.name FOR e IN list_sort([{n: -m.value::BIGINT, name: m.key} FOR m IN internal_mix])[:5]]
        AS top_5_internal_protocols
FROM counts
