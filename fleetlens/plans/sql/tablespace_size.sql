-- Tablespaces (undo included) using at least 1 GiB, whole GiB rounded half up before subtracting.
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
t AS (SELECT db_id, snapshot_ts, tablespace_name, sum(bytes) AS tb FROM df GROUP BY ALL),
f AS (SELECT db_id, snapshot_ts, tablespace_name, sum(bytes) AS fb FROM fs GROUP BY ALL),
g AS (
    SELECT t.db_id, t.snapshot_ts, t.tablespace_name,
           sign(tb) * ((2 * abs(tb) + 1073741824) // 2147483648)
             - sign(fb) * ((2 * abs(fb) + 1073741824) // 2147483648) AS used_gb
    FROM t JOIN f ON f.db_id = t.db_id AND f.snapshot_ts = t.snapshot_ts AND f.tablespace_name = t.tablespace_name
)
SELECT db_id, snapshot_ts, tablespace_name, CAST(used_gb AS BIGINT) AS used_gb, 'OK' AS status
FROM g WHERE used_gb >= 1
