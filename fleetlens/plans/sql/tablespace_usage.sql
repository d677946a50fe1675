-- Tablespaces (undo excluded) above 80% used per collection; above 90% is critical. Rounding is exact, half up.
WITH df AS (
    SELECT db_id, snapshot_ts, fields['tablespace_name'] AS tablespace_name,
           TRY_CAST(trim(fields['bytes'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS bytes
    FROM db_view_rows WHERE view_name = 'dba_data_files'
),
fs AS (
    SELECT db_id, snapshot_ts, fields['tablespace_name'] AS tablespace_name,
           TRY_CAST(trim(fields['bytes'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS bytes
    FROM db_view_rows WHERE view_name = 'dba_free_space'
),
t AS (SELECT db_id, snapshot_ts, tablespace_name, sum(bytes) AS tb FROM df
      WHERE NOT starts_with(tablespace_name, 'UNDO') GROUP BY ALL),
f AS (SELECT db_id, snapshot_ts, tablespace_name, sum(bytes) AS fb FROM fs GROUP BY ALL),
u AS (
    SELECT t.db_id, t.snapshot_ts, t.tablespace_name, tb, fb,
           CASE WHEN tb IS NULL OR tb = 0 OR fb IS NULL THEN NULL
                ELSE sign(tb - fb) * sign(tb) * ((20000 * abs(tb - fb) + abs(tb)) // (2 * abs(tb))) END AS u
    FROM t JOIN f ON f.db_id = t.db_id AND f.snapshot_ts = t.snapshot_ts AND f.tablespace_name = t.tablespace_name
)
SELECT db_id, snapshot_ts, tablespace_name,
       CAST(sign(tb) * ((2 * abs(tb) + 1048576) // 2097152) AS DOUBLE) AS total_mb,
       CAST(sign(fb) * ((200 * abs(fb) + 1048576) // 2097152) AS DOUBLE) / 100 AS free_mb,
       CAST(u AS DOUBLE) / 100 AS util_pct,
       CASE WHEN u > 9000 THEN 'CRITICAL' ELSE 'WARNING' END AS status
FROM u WHERE u > 8000
