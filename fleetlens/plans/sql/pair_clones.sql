-- uses: normalize_events
-- The k-th clone begin with the k-th clone end by event_id, per (area, chain_id); the end names the new VM.
WITH h AS (
    SELECT *, event_type = 'VmBeingClonedEvent' AS is_begin,
           row_number() OVER (PARTITION BY area, chain_id, event_type = 'VmBeingClonedEvent' ORDER BY event_id) AS k
    FROM normalize_events WHERE event_type IN ('VmBeingClonedEvent', 'VmClonedEvent')
)
SELECT b.area, b.chain_id, b.vm_id, b.event_id AS begin_event_id, e.event_id AS end_event_id, 'clone' AS event_type,
       b.event_time, CASE WHEN b.event_id < e.event_id THEN b.username ELSE e.username END AS username,
       b.vm_name, e.vm_name AS to_vm_name, b.host_name AS from_host, e.host_name AS to_host
FROM h b JOIN h e ON b.area = e.area AND b.chain_id = e.chain_id AND b.k = e.k
WHERE b.is_begin AND NOT e.is_begin
