-- Seconds between the times of the primary's current SCN and each standby's applied SCN, graded at 300 and 900.
-- An SCN's time is that of the scn_time row with the greatest SCN at or below it.
WITH d AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['dest_id'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS dest_id,
           TRY_CAST(trim(fields['applied_scn'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS applied_scn
    FROM db_view_rows WHERE view_name = 'v$archive_dest' AND fields['target'] = 'STANDBY'
),
db AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['current_scn'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS current_scn
    FROM db_view_rows WHERE view_name = 'v$database'
),
st AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['scn'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS scn,
           date_trunc('second', CASE WHEN regexp_full_match(trim(fields['scn_ts'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(fields['scn_ts'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END) AS scn_ts
    FROM db_view_rows WHERE view_name = 'scn_time'
),
j AS (
    SELECT d.db_id, d.snapshot_ts, d.dest_id,
           (SELECT s.scn_ts FROM st s WHERE s.db_id = d.db_id AND s.snapshot_ts = d.snapshot_ts AND s.scn <= d.applied_scn
            ORDER BY s.scn DESC LIMIT 1) AS applied_ts,
           (SELECT s.scn_ts FROM st s WHERE s.db_id = d.db_id AND s.snapshot_ts = d.snapshot_ts AND s.scn <= db.current_scn
            ORDER BY s.scn DESC LIMIT 1) AS current_ts
    FROM d LEFT JOIN db ON db.db_id = d.db_id AND db.snapshot_ts = d.snapshot_ts
)
SELECT db_id, snapshot_ts, dest_id, CAST(epoch(current_ts) - epoch(applied_ts) AS BIGINT) AS lag_s,
       CASE WHEN current_ts IS NULL OR applied_ts IS NULL THEN 'WARNING'
            WHEN epoch(current_ts) - epoch(applied_ts) > 900 THEN 'CRITICAL'
            WHEN epoch(current_ts) - epoch(applied_ts) > 300 THEN 'WARNING' ELSE 'OK' END AS status
FROM j
