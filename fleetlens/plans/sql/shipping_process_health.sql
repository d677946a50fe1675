-- Standby transport processes other than ARCH; any not writing is critical.
SELECT db_id, snapshot_ts, fields['process'] AS process, fields['pid'] AS pid, fields['status'] AS proc_status,
       CASE WHEN fields['status'] = 'WRITING' THEN 'OK' ELSE 'CRITICAL' END AS status
FROM db_view_rows
WHERE view_name = 'v$managed_standby' AND fields['process'] IS DISTINCT FROM 'ARCH'
