-- uses: normalize_events
-- The k-th VmBeingHotMigratedEvent with the k-th VmMigratedEvent by event_id, per (area, chain_id, vm_id).
WITH h AS (
    SELECT *, event_type = 'VmBeingHotMigratedEvent' AS is_begin,
           row_number() OVER (PARTITION BY area, chain_id, vm_id, event_type = 'VmBeingHotMigratedEvent' ORDER BY event_id) AS k
    FROM normalize_events WHERE event_type IN ('VmBeingHotMigratedEvent', 'VmMigratedEvent')
)
SELECT b.area, b.chain_id, b.vm_id, b.event_id AS begin_event_id, e.event_id AS end_event_id, 'migrate' AS event_type,
       b.event_time,
       CASE WHEN b.event_id < e.event_id THEN b.username ELSE e.username END AS username,
       CASE WHEN b.event_id < e.event_id THEN b.vm_name ELSE e.vm_name END AS vm_name,
       b.host_name AS from_host, b.datastore_name AS from_ds, e.host_name AS to_host, e.datastore_name AS to_ds
FROM h b JOIN h e ON b.area = e.area AND b.chain_id = e.chain_id AND b.vm_id = e.vm_id AND b.k = e.k
WHERE b.is_begin AND NOT e.is_begin
