-- Physical standby destinations: valid ones gauge 1, others gauge 2 and critical with their error text.
SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['dest_id'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS dest_id,
       CAST(CASE WHEN fields['status'] = 'VALID' THEN 1 ELSE 2 END AS INTEGER) AS gauge,
       CASE WHEN fields['status'] = 'VALID' THEN NULL ELSE fields['error'] END AS error,
       CASE WHEN fields['status'] = 'VALID' THEN 'OK' ELSE 'CRITICAL' END AS status
FROM db_view_rows
WHERE view_name = 'v$archive_dest_status' AND fields['type'] = 'PHYSICAL'
