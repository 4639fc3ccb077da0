WITH RECURSIVE links AS (
    SELECT DISTINCT capture_id, unnest([src_addr, dst_addr]) AS addr, unnest([dst_addr, src_addr]) AS peer
    FROM packets
    WHERE src_addr IS NOT NULL AND dst_addr IS NOT NULL
), reach AS (
    -- A component's lowest address is no higher than any of its own peers.
    SELECT capture_id, addr, addr AS origin FROM links GROUP BY ALL HAVING addr <= min(peer)
    UNION
    SELECT capture_id, peer, origin FROM reach JOIN links USING (capture_id, addr) WHERE origin < peer
)
SELECT capture_id, addr, min(origin) AS component, count(*) OVER (PARTITION BY capture_id, component) AS component_size
FROM reach
GROUP BY capture_id, addr
