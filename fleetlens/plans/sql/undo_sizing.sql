-- Undo space needed for the retention setting as a share of the undo tablespace, graded at 85 and 90.
WITH par AS (
    SELECT db_id, snapshot_ts, fields['name'] AS name, inst_id,
           regexp_replace(fields['value'], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') AS v
    FROM db_view_rows
    WHERE view_name = 'gv$parameter' AND fields['name'] IN ('undo_tablespace', 'undo_retention', 'db_block_size')
),
p AS (SELECT db_id, snapshot_ts, name, first(v ORDER BY inst_id NULLS LAST) AS v FROM par GROUP BY ALL),
s AS (
    SELECT db_id, snapshot_ts, max(CASE WHEN name = 'undo_tablespace' THEN v END) AS undo_name,
           max(CASE WHEN name = 'undo_retention' THEN TRY_CAST(v AS DECIMAL(38, 0)) END) AS ret,
           max(CASE WHEN name = 'db_block_size' THEN TRY_CAST(v AS DECIMAL(38, 0)) END) AS blk
    FROM p GROUP BY ALL
),
pk AS (
    SELECT db_id, snapshot_ts, max(TRY_CAST(trim(fields['undoblks'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT)) AS peak
    FROM db_view_rows WHERE view_name = 'v$undostat' GROUP BY ALL
),
sz AS (
    SELECT d.db_id, d.snapshot_ts, sum(TRY_CAST(trim(d.fields['bytes'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT)) AS bytes
    FROM db_view_rows d JOIN s ON s.db_id = d.db_id AND s.snapshot_ts = d.snapshot_ts
        AND d.fields['tablespace_name'] = s.undo_name
    WHERE d.view_name = 'dba_data_files' GROUP BY ALL
),
keys AS (SELECT db_id, snapshot_ts FROM pk UNION SELECT db_id, snapshot_ts FROM s),
j AS (
    SELECT keys.db_id, keys.snapshot_ts,
           CAST(s.ret AS HUGEINT) * pk.peak * CAST(s.blk AS HUGEINT) + 14400 * CAST(s.blk AS HUGEINT) AS a,
           sz.bytes
    FROM keys
    LEFT JOIN pk ON pk.db_id = keys.db_id AND pk.snapshot_ts = keys.snapshot_ts
    LEFT JOIN s ON s.db_id = keys.db_id AND s.snapshot_ts = keys.snapshot_ts
    LEFT JOIN sz ON sz.db_id = keys.db_id AND sz.snapshot_ts = keys.snapshot_ts
),
n AS (
    SELECT db_id, snapshot_ts, sign(a) * ((2 * abs(a) + 629145600) // 1258291200) AS need_mb,
           sign(bytes) * ((2 * abs(bytes) + 1048576) // 2097152) AS undo_mb
    FROM j
),
u AS (SELECT *, CASE WHEN undo_mb = 0 THEN NULL ELSE need_mb * 100.0 / undo_mb END AS used_pct FROM n)
SELECT db_id, snapshot_ts, CAST(need_mb AS BIGINT) AS need_mb, CAST(undo_mb AS BIGINT) AS undo_mb,
       CAST(used_pct AS DOUBLE) AS used_pct,
       CASE WHEN used_pct IS NULL THEN 'WARNING' WHEN used_pct > 90 THEN 'CRITICAL' WHEN used_pct > 85 THEN 'WARNING'
            ELSE 'OK' END AS status
FROM u
