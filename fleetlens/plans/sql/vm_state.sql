-- Current inventory per inserted VM: first name, last IP set, status and creation and drop times.
WITH v AS (SELECT DISTINCT * FROM vm_changes),
ins AS (SELECT area, vm_id, arg_max(ts, seq) AS create_time, max(seq) AS s FROM v WHERE op = 'INSERT' GROUP BY ALL),
del AS (SELECT area, vm_id, arg_max(ts, seq) AS drop_time, max(seq) AS s FROM v WHERE op = 'DELETE' GROUP BY ALL),
first_name AS (
    SELECT n.area, n.vm_id, arg_min(n.name, n.seq) AS name
    FROM vm_names n JOIN ins ON ins.area = n.area AND ins.vm_id = n.vm_id
    WHERE n.seq > ins.s GROUP BY ALL
),
activation AS (
    SELECT u.area, u.vm_id, min(u.seq) AS seq, arg_min(u."after".ip_address, u.seq) AS ip
    FROM v u
    JOIN ins ON ins.area = u.area AND ins.vm_id = u.vm_id
    LEFT JOIN del ON del.area = u.area AND del.vm_id = u.vm_id
    WHERE u.op = 'UPDATE' AND u.seq > ins.s AND (del.s IS NULL OR u.seq < del.s)
      AND starts_with(u."after".ip_address, '162')
      AND u."after".ip_address IS DISTINCT FROM u."before".ip_address
    GROUP BY ALL
),
ip_change AS (
    SELECT area, vm_id, seq, "after".ip_address AS ip FROM v
    WHERE op = 'UPDATE' AND "before".ip_address IS NOT NULL AND "after".ip_address IS NOT NULL
      AND "before".ip_address <> "after".ip_address
      AND "before".guest_state IS NOT NULL AND "after".guest_state IS NOT NULL
      AND "before".guest_state = "after".guest_state
),
ip_set AS (
    SELECT area, vm_id, arg_max(ip, seq) AS ip
    FROM (SELECT area, vm_id, seq, ip FROM activation UNION ALL SELECT area, vm_id, seq, ip FROM ip_change)
    GROUP BY ALL
)
SELECT ins.area, ins.vm_id, coalesce(f.name, 'None') AS vm_name, ip_set.ip AS ip_addr,
       CASE WHEN del.vm_id IS NOT NULL THEN 'drop' WHEN a.vm_id IS NOT NULL THEN 'exist' ELSE 'create' END AS status,
       ins.create_time, del.drop_time
FROM ins
LEFT JOIN del ON del.area = ins.area AND del.vm_id = ins.vm_id
LEFT JOIN first_name f ON f.area = ins.area AND f.vm_id = ins.vm_id
LEFT JOIN activation a ON a.area = ins.area AND a.vm_id = ins.vm_id
LEFT JOIN ip_set ON ip_set.area = ins.area AND ip_set.vm_id = ins.vm_id
