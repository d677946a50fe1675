-- Last-hour undo peak as a share of the undo tablespace, with undo error maxima.
WITH u AS (
    SELECT db_id, snapshot_ts, CASE WHEN regexp_full_match(trim(fields['begin_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(fields['begin_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END AS begin_time,
           TRY_CAST(trim(fields['undoblks'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS undoblks,
           TRY_CAST(trim(fields['ssolderrcnt'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS ssolderrcnt,
           TRY_CAST(trim(fields['nospaceerrcnt'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS nospaceerrcnt
    FROM db_view_rows WHERE view_name = 'v$undostat'
),
m AS (
    SELECT db_id, snapshot_ts, max(undoblks) AS max_blocks, max(ssolderrcnt) AS max_snapshot_too_old,
           max(nospaceerrcnt) AS max_no_space
    FROM u WHERE begin_time >= snapshot_ts - INTERVAL 1 HOUR AND begin_time <= snapshot_ts GROUP BY ALL
),
p AS (
    SELECT db_id, snapshot_ts,
           first(regexp_replace(fields['value'], '^[\s\xa0]+|[\s\xa0]+$', '', 'g') ORDER BY inst_id NULLS LAST) AS undo_name
    FROM db_view_rows WHERE view_name = 'gv$parameter' AND fields['name'] = 'undo_tablespace' GROUP BY ALL
),
b AS (
    SELECT d.db_id, d.snapshot_ts, sum(TRY_CAST(trim(d.fields['blocks'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT)) AS blocks
    FROM db_view_rows d JOIN p ON p.db_id = d.db_id AND p.snapshot_ts = d.snapshot_ts
        AND d.fields['tablespace_name'] = p.undo_name
    WHERE d.view_name = 'dba_data_files' GROUP BY ALL
),
j AS (
    SELECT m.*, CASE WHEN b.blocks IS NULL OR b.blocks = 0 OR m.max_blocks IS NULL THEN NULL
                     ELSE sign(m.max_blocks) * sign(b.blocks)
                          * ((20000 * abs(m.max_blocks) + abs(b.blocks)) // (2 * abs(b.blocks))) END AS u
    FROM m LEFT JOIN b ON b.db_id = m.db_id AND b.snapshot_ts = m.snapshot_ts
)
SELECT db_id, snapshot_ts, max_blocks, max_snapshot_too_old, max_no_space, CAST(u AS DOUBLE) / 100 AS usage_pct,
       CASE WHEN max_snapshot_too_old > 0 OR max_no_space > 0 OR u IS NULL OR u > 8000 THEN 'WARNING' ELSE 'OK' END
           AS status
FROM j
