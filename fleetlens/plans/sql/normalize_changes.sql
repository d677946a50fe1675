-- uses: audit_log, vm_state, reconcile_ips, mark_shared_disks
-- Published change records: operation names, KiB to MiB and GiB in integer division, shared disks zeroed, UTC+8.
SELECT a.area, a.id, a.vm_id, a.vm_name, r.ip_addr,
       CASE a.op_type WHEN 1 THEN 'update' WHEN 2 THEN 'insert' WHEN 3 THEN 'delete' END AS event_type, a.hd_type,
       CAST(CASE WHEN a.old_value IS NULL THEN 0 WHEN m.shared THEN 0
                 WHEN a.hd_type = 'disk_space' THEN (a.old_value // 1024) // 1024
                 WHEN a.hd_type = 'mem' THEN a.old_value // 1024 ELSE a.old_value END AS BIGINT) AS old_value,
       CAST(CASE WHEN a.new_value IS NULL THEN 0 WHEN m.shared THEN 0
                 WHEN a.hd_type = 'disk_space' THEN (a.new_value // 1024) // 1024
                 WHEN a.hd_type = 'mem' THEN a.new_value // 1024 ELSE a.new_value END AS BIGINT) AS new_value,
       a.event_time + INTERVAL 8 HOUR AS event_time, coalesce(a.comment, 'None') AS comment
FROM audit_log a
JOIN reconcile_ips r ON r.area = a.area AND r.id = a.id
LEFT JOIN mark_shared_disks m ON m.area = a.area AND m.id = a.id
