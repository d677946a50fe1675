-- Long operations of the last hour (RMAN, Gather and Advisor excluded) in elapsed-time buckets, per instance and total.
WITH o AS (
    SELECT db_id, snapshot_ts, inst_id, fields['opname'] AS opname, CASE WHEN regexp_full_match(trim(fields['start_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(fields['start_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END AS start_time,
           TRY_CAST(trim(fields['elapsed_seconds'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS e
    FROM db_view_rows WHERE view_name = 'gv$session_longops'
),
k AS (
    SELECT * FROM o
    WHERE start_time >= snapshot_ts - INTERVAL 1 HOUR AND start_time <= snapshot_ts
      AND NOT (starts_with(opname, 'RMAN') OR starts_with(opname, 'Gather') OR starts_with(opname, 'Advisor'))
),
h AS (
    SELECT db_id, snapshot_ts, CASE WHEN grouping(inst_id) = 1 THEN NULL ELSE inst_id END AS inst_id,
           count_if(e BETWEEN 6 AND 10) AS b6_10, count_if(e BETWEEN 11 AND 30) AS b11_30,
           count_if(e BETWEEN 31 AND 60) AS b31_60, count_if(e BETWEEN 61 AND 600) AS b61_600,
           count_if(e BETWEEN 601 AND 1200) AS b601_1200, count_if(e > 1200) AS b1200_plus
    FROM k GROUP BY GROUPING SETS ((db_id, snapshot_ts, inst_id), (db_id, snapshot_ts))
)
SELECT db_id, snapshot_ts, inst_id, b6_10, b11_30, b31_60, b61_600, b601_1200, b1200_plus,
       CASE WHEN b1200_plus > 0 THEN 'WARNING' ELSE 'OK' END AS status
FROM h
