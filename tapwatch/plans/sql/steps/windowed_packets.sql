-- Each packet with its 30-second window and whether it is internal.
SELECT *,
    time_bucket(INTERVAL 30 SECOND, ts) AS window_start,
    coalesce(src_addr LIKE '172.20.1.%' AND dst_addr LIKE '172.20.1.%', false) OR protocol LIKE 'ARP%' AS internal
FROM packets
