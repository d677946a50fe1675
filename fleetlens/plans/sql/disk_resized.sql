-- One audit row per disk update whose capacity (trimmed text as a whole number) changed.
WITH d AS (
    SELECT DISTINCT area, seq, vm_id, ts, "after".vdevice_id AS vdevice_id, "after".update_key AS update_key,
           TRY_CAST(trim("before".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS o,
           TRY_CAST(trim("after".hardware_device_capacity_in, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS n
    FROM disk_changes WHERE op = 'UPDATE'
)
SELECT area, seq, vm_id, CAST(1 AS INTEGER) AS op_type, 'disk_space' AS hd_type, o AS old_value, n AS new_value,
       vdevice_id, update_key, CAST(NULL AS VARCHAR) AS lun_uuid, ts AS event_time
FROM d
WHERE o IS NOT NULL AND n IS NOT NULL AND o <> n
