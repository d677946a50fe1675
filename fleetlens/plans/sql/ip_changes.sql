-- One ip audit row per update that changed the IP while the guest state stayed the same; the old IP is the comment.
SELECT DISTINCT area, seq, vm_id, CAST(1 AS INTEGER) AS op_type, 'ip' AS hd_type, "before".ip_address AS comment,
       "after".ip_address AS ip_addr, ts AS event_time
FROM vm_changes
WHERE op = 'UPDATE' AND "before".ip_address IS NOT NULL AND "after".ip_address IS NOT NULL
  AND "before".ip_address <> "after".ip_address
  AND "before".guest_state IS NOT NULL AND "after".guest_state IS NOT NULL
  AND "before".guest_state = "after".guest_state
