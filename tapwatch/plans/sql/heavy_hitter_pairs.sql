SELECT src_addr, dst_addr, count(*) AS packet_estimate, sum(count(*)) OVER ()::BIGINT AS total_packets
FROM packets
WHERE src_addr IS NOT NULL AND dst_addr IS NOT NULL
GROUP BY src_addr, dst_addr
QUALIFY packet_estimate * 1000 >= total_packets
