-- The first configuration name after a VM's insert, on each of its creation rows.
WITH ins AS (SELECT DISTINCT area, seq, vm_id FROM vm_changes WHERE op = 'INSERT'),
first_name AS (
    SELECT n.area, n.vm_id, arg_min(n.name, n.seq) AS name
    FROM vm_names n JOIN ins ON ins.area = n.area AND ins.vm_id = n.vm_id
    WHERE n.seq > ins.seq
    GROUP BY ALL
),
created AS (
    SELECT area, seq, vm_id, h.hd_type
    FROM ins, (VALUES ('mem'), ('cpu'), ('nic'), ('disk')) AS h(hd_type)
)
SELECT c.area, c.seq, c.hd_type, c.vm_id, f.name AS vm_name
FROM created c JOIN first_name f ON f.area = c.area AND f.vm_id = c.vm_id
