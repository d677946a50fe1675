-- Four audit rows per VM delete, from the last values to zero, with the VM's name and IP as of the delete.
WITH v AS (SELECT DISTINCT * FROM vm_changes),
ins AS (SELECT area, vm_id, min(seq) AS s FROM v WHERE op = 'INSERT' GROUP BY ALL),
del AS (SELECT area, vm_id, min(seq) AS s FROM v WHERE op = 'DELETE' GROUP BY ALL),
first_name AS (
    SELECT n.area, n.vm_id, arg_min(n.name, n.seq) AS name, min(n.seq) AS s
    FROM vm_names n JOIN ins ON ins.area = n.area AND ins.vm_id = n.vm_id
    WHERE n.seq > ins.s GROUP BY ALL
),
ip_fact AS (
    SELECT u.area, u.vm_id, min(u.seq) AS seq, arg_min(u."after".ip_address, u.seq) AS ip
    FROM v u
    JOIN ins ON ins.area = u.area AND ins.vm_id = u.vm_id
    LEFT JOIN del ON del.area = u.area AND del.vm_id = u.vm_id
    WHERE u.op = 'UPDATE' AND u.seq > ins.s AND (del.s IS NULL OR u.seq < del.s)
      AND starts_with(u."after".ip_address, '162')
      AND u."after".ip_address IS DISTINCT FROM u."before".ip_address
    GROUP BY u.area, u.vm_id
    UNION ALL
    SELECT area, vm_id, seq, "after".ip_address FROM v
    WHERE op = 'UPDATE' AND "before".ip_address IS NOT NULL AND "after".ip_address IS NOT NULL
      AND "before".ip_address <> "after".ip_address
      AND "before".guest_state IS NOT NULL AND "after".guest_state IS NOT NULL
      AND "before".guest_state = "after".guest_state
),
dels AS (SELECT area, seq, vm_id, ts, "before" FROM v WHERE op = 'DELETE'),
hw AS (
    SELECT area, seq, vm_id, ts, 'mem' AS hd_type, "before".mem_size_mb AS o FROM dels
    UNION ALL SELECT area, seq, vm_id, ts, 'cpu', "before".num_vcpu FROM dels
    UNION ALL SELECT area, seq, vm_id, ts, 'nic', "before".num_nic FROM dels
    UNION ALL SELECT area, seq, vm_id, ts, 'disk', "before".num_disk FROM dels
)
SELECT hw.area, hw.seq, hw.vm_id, hw.hd_type, CAST(3 AS INTEGER) AS op_type, CAST(hw.o AS BIGINT) AS old_value,
       CAST(0 AS BIGINT) AS new_value,
       CASE WHEN f.s < hw.seq THEN f.name ELSE 'None' END AS vm_name,
       coalesce((SELECT arg_max(x.ip, x.seq) FROM ip_fact x
                 WHERE x.area = hw.area AND x.vm_id = hw.vm_id AND x.seq < hw.seq), '-1') AS ip_addr,
       hw.ts AS event_time
FROM hw LEFT JOIN first_name f ON f.area = hw.area AND f.vm_id = hw.vm_id
