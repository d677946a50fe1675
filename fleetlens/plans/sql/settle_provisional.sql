-- Hardware rows of a VM take the value of its last later update made while the VM was still unnamed.
WITH v AS (SELECT DISTINCT * FROM vm_changes),
hw AS (
    SELECT area, seq, vm_id, op, 'mem' AS hd_type, "before".mem_size_mb AS o, "after".mem_size_mb AS n FROM v
    UNION ALL SELECT area, seq, vm_id, op, 'cpu', "before".num_vcpu, "after".num_vcpu FROM v
    UNION ALL SELECT area, seq, vm_id, op, 'nic', "before".num_nic, "after".num_nic FROM v
    UNION ALL SELECT area, seq, vm_id, op, 'disk', "before".num_disk, "after".num_disk FROM v
),
audit_rows AS (
    SELECT area, seq, vm_id, hd_type, n AS new_value FROM hw WHERE op = 'INSERT'
    UNION ALL
    SELECT area, seq, vm_id, hd_type, n FROM hw WHERE op = 'UPDATE' AND o IS NOT NULL AND n IS NOT NULL AND o <> n
),
first_name AS (SELECT area, vm_id, min(seq) AS s FROM vm_names GROUP BY ALL),
unnamed_updates AS (
    SELECT hw.area, hw.seq, hw.vm_id, hw.hd_type, hw.n
    FROM hw LEFT JOIN first_name f ON f.area = hw.area AND f.vm_id = hw.vm_id
    WHERE hw.op = 'UPDATE' AND hw.o IS NOT NULL AND hw.n IS NOT NULL AND hw.o <> hw.n
      AND (f.s IS NULL OR f.s >= hw.seq)
)
SELECT r.area, r.seq, r.hd_type, r.vm_id,
       CAST(coalesce((SELECT u.n FROM unnamed_updates u
                      WHERE u.area = r.area AND u.vm_id = r.vm_id AND u.hd_type = r.hd_type AND u.seq > r.seq
                      ORDER BY u.seq DESC LIMIT 1), r.new_value) AS BIGINT) AS new_value
FROM audit_rows r
