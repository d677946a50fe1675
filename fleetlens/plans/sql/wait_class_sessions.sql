-- Active non-idle sessions per collection, instance and wait class, graded at 5 (warning) and 10 (critical).
WITH s AS (SELECT DISTINCT * FROM db_sessions WHERE status = 'ACTIVE' AND wait_class <> 'Idle'),
c AS (SELECT db_id, snapshot_ts, inst_id, wait_class, count(*) AS n_sessions FROM s GROUP BY ALL)
SELECT db_id, snapshot_ts, inst_id, wait_class, n_sessions,
       CASE WHEN n_sessions > 10 THEN 'CRITICAL' WHEN n_sessions > 5 THEN 'WARNING' ELSE 'OK' END AS status
FROM c
