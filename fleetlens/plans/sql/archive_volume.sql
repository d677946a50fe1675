-- Archived logs from yesterday 00:00 to today 00:00 (both included) per successful collection, against limits.
WITH ok AS (SELECT DISTINCT db_id, snapshot_ts FROM db_collections WHERE error IS NULL),
l AS (
    SELECT db_id, snapshot_ts,
           CASE WHEN regexp_full_match(trim(fields['first_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(replace(trim(fields['first_time'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END AS first_time,
           TRY_CAST(trim(fields['blocks'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS blocks
    FROM db_view_rows WHERE view_name = 'v$archived_log'
),
a AS (
    SELECT ok.db_id, ok.snapshot_ts, count(l.first_time) AS n_logs, sum(l.blocks) AS b
    FROM ok LEFT JOIN l ON l.db_id = ok.db_id AND l.snapshot_ts = ok.snapshot_ts
        AND l.first_time >= CAST(CAST(ok.snapshot_ts AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)
        AND l.first_time <= CAST(CAST(ok.snapshot_ts AS DATE) AS TIMESTAMP)
    GROUP BY ALL
),
s AS (SELECT *, coalesce(sign(b) * ((102400 * abs(b) + 1073741824) // 2147483648), 0) AS g FROM a)
SELECT db_id, snapshot_ts, n_logs, CAST(g AS DOUBLE) / 100 AS size_gb,
       CASE WHEN n_logs > 200 OR g > 10000 THEN 'WARNING' ELSE 'OK' END AS status
FROM s
