-- Uptime per instance; under an hour (or unknown) is critical.
WITH i AS (
    SELECT db_id, snapshot_ts, inst_id,
           CASE WHEN regexp_full_match(trim(fields['startup_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(trim(fields['startup_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END AS startup
    FROM db_view_rows WHERE view_name = 'gv$instance'
)
SELECT db_id, snapshot_ts, inst_id, CAST(epoch(snapshot_ts) - epoch(startup) AS BIGINT) AS uptime_s,
       CASE WHEN startup IS NULL OR epoch(snapshot_ts) - epoch(startup) < 3600 THEN 'CRITICAL' ELSE 'OK' END AS status
FROM i
