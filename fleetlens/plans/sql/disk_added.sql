-- One audit row per new virtual disk: size from zero to its capacity, with the storage unit of its backing.
WITH d AS (SELECT DISTINCT * FROM disk_changes WHERE op = 'INSERT'),
b AS (SELECT DISTINCT area, vm_id, update_key, device_backing_lun_uuid FROM disk_backing)
SELECT d.area, d.seq, d.vm_id, CAST(2 AS INTEGER) AS op_type, 'disk_space' AS hd_type, CAST(0 AS BIGINT) AS old_value,
       TRY_CAST(trim(d."after".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT)
           AS new_value,
       d."after".vdevice_id AS vdevice_id, d."after".update_key AS update_key, b.device_backing_lun_uuid AS lun_uuid,
       d.ts AS event_time
FROM d LEFT JOIN b ON b.area = d.area AND b.vm_id = d.vm_id AND b.update_key = d."after".update_key
