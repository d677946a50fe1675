-- Share of database time per non-idle wait class above 0.1, names without spaces.
WITH m AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['wait_class_no'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS no,
           TRY_CAST(trim(fields['dbtime_in_wait'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 10)) AS t
    FROM db_view_rows WHERE view_name = 'v$waitclassmetric'
),
c AS (
    SELECT db_id, snapshot_ts, TRY_CAST(trim(fields['wait_class_no'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS no, fields['wait_class'] AS wc
    FROM db_view_rows WHERE view_name = 'v$system_wait_class'
)
SELECT m.db_id, m.snapshot_ts, replace(c.wc, ' ', '') AS class_name, CAST(round(m.t, 2) AS DOUBLE) AS pct,
       'OK' AS status
FROM m JOIN c ON c.db_id = m.db_id AND c.snapshot_ts = m.snapshot_ts AND c.no = m.no
WHERE c.wc <> 'Idle' AND m.t > 0.1
