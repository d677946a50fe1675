-- The first update after a VM's insert (and before its delete) that sets an IP with the site prefix activates it.
WITH v AS (SELECT DISTINCT * FROM vm_changes),
ins AS (SELECT area, vm_id, min(seq) AS s FROM v WHERE op = 'INSERT' GROUP BY ALL),
del AS (SELECT area, vm_id, min(seq) AS s FROM v WHERE op = 'DELETE' GROUP BY ALL),
cand AS (
    SELECT u.area, u.vm_id, u.seq, u."after".ip_address AS ip
    FROM v u
    JOIN ins ON ins.area = u.area AND ins.vm_id = u.vm_id
    LEFT JOIN del ON del.area = u.area AND del.vm_id = u.vm_id
    WHERE u.op = 'UPDATE' AND u.seq > ins.s AND (del.s IS NULL OR u.seq < del.s)
      AND starts_with(u."after".ip_address, '162')
      AND u."after".ip_address IS DISTINCT FROM u."before".ip_address
)
SELECT area, vm_id, min(seq) AS seq, arg_min(ip, seq) AS ip_addr, 'create' AS from_status, 'exist' AS to_status
FROM cand GROUP BY area, vm_id
