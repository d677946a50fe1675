-- Replication settings of each physical destination that differ from the expected configuration.
WITH d AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['dest_id'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS dest_id,
           fields['recovery_mode'] AS recovery_mode, fields['database_mode'] AS database_mode
    FROM db_view_rows WHERE view_name = 'v$archive_dest_status' AND fields['type'] = 'PHYSICAL'
),
db AS (
    SELECT db_id, snapshot_ts, fields['protection_mode'] AS protection_mode, fields['database_role'] AS database_role,
           fields['switchover_status'] AS switchover_status
    FROM db_view_rows WHERE view_name = 'v$database'
),
s AS (
    SELECT d.db_id, d.snapshot_ts, d.dest_id, x.setting, x.actual, x.expected
    FROM d JOIN db ON db.db_id = d.db_id AND db.snapshot_ts = d.snapshot_ts,
    LATERAL (VALUES ('protection_mode', db.protection_mode, 'MAXIMUM PERFORMANCE'),
                    ('database_role', db.database_role, 'PRIMARY'),
                    ('switchover_status', db.switchover_status, 'TO STANDBY'),
                    ('recovery_mode', d.recovery_mode, 'MANAGED REAL TIME APPLY'),
                    ('database_mode', d.database_mode, 'OPEN_READ-ONLY')) AS x(setting, actual, expected)
)
SELECT db_id, snapshot_ts, dest_id, setting, actual, expected, 'CRITICAL' AS status
FROM s WHERE actual IS DISTINCT FROM expected
