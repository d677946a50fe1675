-- Usage of the disk group each valid archive destination writes to, graded at 80 and 90.
WITH d AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['dest_id'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS dest_id,
           upper(ltrim(fields['destination'], '+')) AS grp
    FROM db_view_rows WHERE view_name = 'v$archive_dest' AND fields['status'] = 'VALID'
),
rf AS (
    SELECT db_id, snapshot_ts, upper(substr(fields['name'], 2)) AS grp
    FROM db_view_rows WHERE view_name = 'v$recovery_file_dest'
),
resolved AS (
    SELECT d.db_id, d.snapshot_ts, d.dest_id, rf.grp
    FROM d JOIN rf ON rf.db_id = d.db_id AND rf.snapshot_ts = d.snapshot_ts WHERE d.grp = 'USE_DB_RECOVERY_FILE_DEST'
    UNION ALL
    SELECT db_id, snapshot_ts, dest_id, grp FROM d WHERE grp IS DISTINCT FROM 'USE_DB_RECOVERY_FILE_DEST'
),
g AS (
    SELECT db_id, snapshot_ts, fields['name'] AS name,
           TRY_CAST(trim(fields['total_mb'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS t,
           TRY_CAST(trim(fields['free_mb'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS f
    FROM db_view_rows WHERE view_name = 'v$asm_diskgroup'
),
u AS (
    SELECT r.db_id, r.snapshot_ts, r.dest_id, g.name AS diskgroup,
           CASE WHEN g.t IS NULL OR g.t = 0 OR g.f IS NULL THEN NULL
                ELSE sign(g.t - g.f) * sign(g.t) * ((20000 * abs(g.t - g.f) + abs(g.t)) // (2 * abs(g.t))) END AS u
    FROM resolved r JOIN g ON g.db_id = r.db_id AND g.snapshot_ts = r.snapshot_ts AND upper(g.name) = r.grp
)
SELECT db_id, snapshot_ts, dest_id, diskgroup, CAST(u AS DOUBLE) / 100 AS util_pct,
       CASE WHEN u IS NULL OR u > 9000 THEN 'CRITICAL' WHEN u > 8000 THEN 'WARNING' ELSE 'OK' END AS status
FROM u
