-- Four audit rows (mem, cpu, nic, disk) per distinct VM insert, from zero to the inserted values.
WITH ins AS (SELECT DISTINCT area, seq, vm_id, ts, "after" FROM vm_changes WHERE op = 'INSERT'),
hw AS (
    SELECT area, seq, vm_id, ts, 'mem' AS hd_type, "after".mem_size_mb AS new_value FROM ins
    UNION ALL SELECT area, seq, vm_id, ts, 'cpu', "after".num_vcpu FROM ins
    UNION ALL SELECT area, seq, vm_id, ts, 'nic', "after".num_nic FROM ins
    UNION ALL SELECT area, seq, vm_id, ts, 'disk', "after".num_disk FROM ins
)
SELECT area, seq, vm_id, hd_type, CAST(2 AS INTEGER) AS op_type, CAST(0 AS BIGINT) AS old_value,
       CAST(new_value AS BIGINT) AS new_value, 'None' AS vm_name, '-1' AS ip_addr, ts AS event_time
FROM hw
