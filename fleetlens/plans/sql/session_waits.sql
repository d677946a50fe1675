-- Active non-idle sessions per wait event, plus a total graded at 5 and 10; any row-lock wait (240) warns.
WITH s AS (SELECT DISTINCT * FROM db_sessions WHERE status = 'ACTIVE' AND wait_class <> 'Idle'),
e AS (SELECT db_id, snapshot_ts, event_no, count(*) AS n FROM s GROUP BY ALL),
t AS (SELECT db_id, snapshot_ts, sum(n) AS total, max(CASE WHEN event_no = 240 THEN 1 ELSE 0 END) AS lock_wait
      FROM e GROUP BY ALL)
SELECT db_id, snapshot_ts, event_no, n AS n_sessions, CASE WHEN event_no = 240 THEN 'WARNING' ELSE 'OK' END AS status
FROM e
UNION ALL
SELECT db_id, snapshot_ts, NULL, CAST(total AS BIGINT),
       CASE WHEN total > 10 THEN 'CRITICAL' WHEN total > 5 OR lock_wait = 1 THEN 'WARNING' ELSE 'OK' END
FROM t
