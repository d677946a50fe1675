-- uses: audit_log, vm_state, reconcile_ips, mark_shared_disks, normalize_changes
-- The JSON message of each change record; NULL fields are JSON null.
SELECT area, id,
       json_object('id', id, 'vm_id', vm_id, 'vm_name', vm_name, 'ip_addr', ip_addr, 'event_type', event_type,
                   'hd_type', hd_type, 'old_value', old_value, 'new_value', new_value,
                   '@timestamp', strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'desc', comment, 'area', area)::VARCHAR
           AS value
FROM normalize_changes
