-- One audit row per changed hardware attribute of a distinct VM update; changes to or from NULL give none.
WITH upd AS (SELECT DISTINCT area, seq, vm_id, ts, "before", "after" FROM vm_changes WHERE op = 'UPDATE'),
hw AS (
    SELECT area, seq, vm_id, ts, 'mem' AS hd_type, "before".mem_size_mb AS o, "after".mem_size_mb AS n FROM upd
    UNION ALL SELECT area, seq, vm_id, ts, 'cpu', "before".num_vcpu, "after".num_vcpu FROM upd
    UNION ALL SELECT area, seq, vm_id, ts, 'nic', "before".num_nic, "after".num_nic FROM upd
    UNION ALL SELECT area, seq, vm_id, ts, 'disk', "before".num_disk, "after".num_disk FROM upd
)
SELECT area, seq, vm_id, hd_type, CAST(1 AS INTEGER) AS op_type, CAST(o AS BIGINT) AS old_value,
       CAST(n AS BIGINT) AS new_value, ts AS event_time
FROM hw
WHERE o IS NOT NULL AND n IS NOT NULL AND o <> n
