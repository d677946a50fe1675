-- The whole audit log with every amendment applied, ids seq*8 + position + 1.
-- IP facts (activation, IP changes) sit at position 4 of their update, after its hardware rows.
WITH v AS (SELECT DISTINCT * FROM vm_changes),
d AS (SELECT DISTINCT * FROM disk_changes),
b AS (SELECT DISTINCT area, vm_id, update_key, device_backing_lun_uuid FROM disk_backing),
ins AS (SELECT area, vm_id, min(seq) AS s FROM v WHERE op = 'INSERT' GROUP BY ALL),
del AS (SELECT area, vm_id, min(seq) AS s FROM v WHERE op = 'DELETE' GROUP BY ALL),
first_name AS (
    SELECT n.area, n.vm_id, arg_min(n.name, n.seq) AS name, min(n.seq) AS s
    FROM vm_names n JOIN ins ON ins.area = n.area AND ins.vm_id = n.vm_id
    WHERE n.seq > ins.s GROUP BY ALL
),
activation AS (
    SELECT u.area, u.vm_id, min(u.seq) * 8 + 5 AS pos, arg_min(u."after".ip_address, u.seq) AS ip
    FROM v u
    JOIN ins ON ins.area = u.area AND ins.vm_id = u.vm_id
    LEFT JOIN del ON del.area = u.area AND del.vm_id = u.vm_id
    WHERE u.op = 'UPDATE' AND u.seq > ins.s AND (del.s IS NULL OR u.seq < del.s)
      AND starts_with(u."after".ip_address, '162')
      AND u."after".ip_address IS DISTINCT FROM u."before".ip_address
    GROUP BY ALL
),
ip_change AS (
    SELECT area, vm_id, seq, seq * 8 + 5 AS pos, "before".ip_address AS old_ip, "after".ip_address AS ip, ts FROM v
    WHERE op = 'UPDATE' AND "before".ip_address IS NOT NULL AND "after".ip_address IS NOT NULL
      AND "before".ip_address <> "after".ip_address
      AND "before".guest_state IS NOT NULL AND "after".guest_state IS NOT NULL
      AND "before".guest_state = "after".guest_state
),
ip_fact AS (SELECT area, vm_id, pos, ip FROM activation UNION ALL SELECT area, vm_id, pos, ip FROM ip_change),
hw AS (
    SELECT area, seq, vm_id, op, ts, 'mem' AS hd_type, 0 AS p, "before".mem_size_mb AS o, "after".mem_size_mb AS n FROM v
    UNION ALL SELECT area, seq, vm_id, op, ts, 'cpu', 1, "before".num_vcpu, "after".num_vcpu FROM v
    UNION ALL SELECT area, seq, vm_id, op, ts, 'nic', 2, "before".num_nic, "after".num_nic FROM v
    UNION ALL SELECT area, seq, vm_id, op, ts, 'disk', 3, "before".num_disk, "after".num_disk FROM v
),
unnamed_updates AS (
    SELECT hw.area, hw.seq, hw.vm_id, hw.hd_type, hw.n
    FROM hw LEFT JOIN (SELECT area, vm_id, min(seq) AS s FROM vm_names GROUP BY ALL) f
        ON f.area = hw.area AND f.vm_id = hw.vm_id
    WHERE hw.op = 'UPDATE' AND hw.o IS NOT NULL AND hw.n IS NOT NULL AND hw.o <> hw.n AND (f.s IS NULL OR f.s >= hw.seq)
),
raw AS (
    SELECT area, seq, vm_id, hd_type, p, 2 AS op_type, 0 AS old_value, n AS new_value, ts,
           NULL AS comment, NULL AS vdevice_id, NULL AS update_key, NULL AS lun_uuid, NULL AS own_ip
    FROM hw WHERE op = 'INSERT'
    UNION ALL
    SELECT area, seq, vm_id, hd_type, p, 3, o, 0, ts, NULL, NULL, NULL, NULL, NULL FROM hw WHERE op = 'DELETE'
    UNION ALL
    SELECT area, seq, vm_id, hd_type, p, 1, o, n, ts, NULL, NULL, NULL, NULL, NULL
    FROM hw WHERE op = 'UPDATE' AND o IS NOT NULL AND n IS NOT NULL AND o <> n
    UNION ALL
    SELECT area, seq, vm_id, 'ip', 4, 1, NULL, NULL, ts, old_ip, NULL, NULL, NULL, ip FROM ip_change
    UNION ALL
    SELECT d.area, d.seq, d.vm_id, 'disk_space', 0, 2, 0,
           TRY_CAST(trim(d."after".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT),
           d.ts, NULL, d."after".vdevice_id, d."after".update_key, b.device_backing_lun_uuid, NULL
    FROM d LEFT JOIN b ON b.area = d.area AND b.vm_id = d.vm_id AND b.update_key = d."after".update_key
    WHERE d.op = 'INSERT'
    UNION ALL
    SELECT x.area, x.seq, x.vm_id, 'disk_space', 0, 3,
           TRY_CAST(trim(x."before".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT),
           0, x.ts, NULL, x."before".vdevice_id, x."before".update_key,
           (SELECT b2.device_backing_lun_uuid FROM d a LEFT JOIN b b2
                ON b2.area = a.area AND b2.vm_id = a.vm_id AND b2.update_key = a."after".update_key
            WHERE a.op = 'INSERT' AND a.area = x.area AND a.vm_id = x.vm_id
              AND a."after".update_key = x."before".update_key AND a.seq < x.seq
            ORDER BY a.seq DESC LIMIT 1), NULL
    FROM d x WHERE x.op = 'DELETE'
    UNION ALL
    SELECT area, seq, vm_id, 'disk_space', 0, 1,
           TRY_CAST(trim("before".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT),
           TRY_CAST(trim("after".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT),
           ts, NULL, "after".vdevice_id, "after".update_key, NULL, NULL
    FROM d
    WHERE op = 'UPDATE'
      AND TRY_CAST(trim("before".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT)
          <> TRY_CAST(trim("after".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT)
),
ided AS (SELECT *, seq * 8 + p + 1 AS id FROM raw)
SELECT r.id, r.area, r.vm_id,
       CASE WHEN r.op_type = 2 AND r.hd_type IN ('mem', 'cpu', 'nic', 'disk') THEN coalesce(f.name, 'None')
            WHEN f.s < r.seq THEN f.name ELSE 'None' END AS vm_name,
       CASE WHEN r.hd_type = 'ip' THEN r.own_ip
            WHEN r.op_type = 2 AND r.hd_type IN ('mem', 'cpu', 'nic', 'disk') THEN coalesce(
                (SELECT arg_max(x.ip, x.pos) FROM ip_fact x WHERE x.area = r.area AND x.vm_id = r.vm_id), '-1')
            ELSE coalesce(
                (SELECT arg_max(c.ip, c.pos) FROM ip_change c WHERE c.area = r.area AND c.vm_id = r.vm_id AND c.pos > r.id),
                (SELECT arg_max(x.ip, x.pos) FROM ip_fact x WHERE x.area = r.area AND x.vm_id = r.vm_id AND x.pos < r.id),
                '-1') END AS ip_addr,
       CAST(r.op_type AS INTEGER) AS op_type, r.hd_type, CAST(r.old_value AS BIGINT) AS old_value,
       CAST(CASE WHEN r.op_type IN (1, 2) AND r.hd_type IN ('mem', 'cpu', 'nic', 'disk') THEN coalesce(
                (SELECT u.n FROM unnamed_updates u WHERE u.area = r.area AND u.vm_id = r.vm_id
                     AND u.hd_type = r.hd_type AND u.seq > r.seq ORDER BY u.seq DESC LIMIT 1), r.new_value)
            ELSE r.new_value END AS BIGINT) AS new_value,
       r.ts AS event_time, CAST(r.comment AS VARCHAR) AS comment, CAST(r.vdevice_id AS BIGINT) AS vdevice_id,
       CAST(r.update_key AS BIGINT) AS update_key, CAST(r.lun_uuid AS VARCHAR) AS lun_uuid
FROM ided r LEFT JOIN first_name f ON f.area = r.area AND f.vm_id = r.vm_id
