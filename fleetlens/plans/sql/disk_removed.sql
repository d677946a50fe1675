-- One audit row per removed virtual disk: size to zero, storage unit from the latest earlier addition of that disk.
WITH b AS (SELECT DISTINCT area, vm_id, update_key, device_backing_lun_uuid FROM disk_backing),
added AS (
    SELECT d.area, d.seq, d.vm_id, d."after".update_key AS update_key, b.device_backing_lun_uuid AS lun_uuid
    FROM (SELECT DISTINCT * FROM disk_changes WHERE op = 'INSERT') d
    LEFT JOIN b ON b.area = d.area AND b.vm_id = d.vm_id AND b.update_key = d."after".update_key
),
del AS (SELECT DISTINCT * FROM disk_changes WHERE op = 'DELETE')
SELECT del.area, del.seq, del.vm_id, CAST(3 AS INTEGER) AS op_type, 'disk_space' AS hd_type,
       TRY_CAST(trim(del."before".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT)
           AS old_value,
       CAST(0 AS BIGINT) AS new_value, del."before".vdevice_id AS vdevice_id, del."before".update_key AS update_key,
       (SELECT a.lun_uuid FROM added a
        WHERE a.area = del.area AND a.vm_id = del.vm_id AND a.update_key = del."before".update_key AND a.seq < del.seq
        ORDER BY a.seq DESC LIMIT 1) AS lun_uuid,
       del.ts AS event_time
FROM del
