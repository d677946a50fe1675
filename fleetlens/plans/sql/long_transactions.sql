-- Transactions open at least 9,072 s (age in days over 0.1 after rounding) with their session and undo MiB.
WITH t AS (
    SELECT db_id, snapshot_ts, inst_id, fields['addr'] AS addr, CASE WHEN regexp_full_match(trim(fields['start_date'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(fields['start_date'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END AS start_date,
           TRY_CAST(trim(fields['used_ublk'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS ublk
    FROM db_view_rows WHERE view_name = 'gv$transaction'
),
s AS (SELECT DISTINCT * FROM db_sessions),
blk AS (
    SELECT db_id, snapshot_ts, inst_id, max(TRY_CAST(trim(fields['value'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0))) AS b
    FROM db_view_rows WHERE view_name = 'gv$parameter' AND fields['name'] = 'db_block_size' GROUP BY ALL
),
j AS (
    SELECT t.db_id, t.snapshot_ts, t.inst_id, s.sid, s.serial_no, s.username,
           CAST(epoch(t.snapshot_ts) - epoch(t.start_date) AS BIGINT) AS age_s, t.ublk * CAST(blk.b AS HUGEINT) AS bytes
    FROM t
    JOIN s ON s.db_id = t.db_id AND s.snapshot_ts = t.snapshot_ts AND s.inst_id = t.inst_id AND s.taddr = t.addr
    LEFT JOIN blk ON blk.db_id = t.db_id AND blk.snapshot_ts = t.snapshot_ts AND blk.inst_id = t.inst_id
)
SELECT db_id, snapshot_ts, inst_id, sid, serial_no, username, age_s,
       CAST(sign(bytes) * ((200 * abs(bytes) + 1048576) // 2097152) AS DOUBLE) / 100 AS undo_mb, 'WARNING' AS status
FROM j WHERE sign(age_s) * ((200 * abs(age_s) + 86400) // 172800) > 10
