-- DB time minutes of recent repository intervals per instance, differenced in snap_id order; over 60 per CPU (2) warns.
WITH ok AS (SELECT DISTINCT db_id, snapshot_ts FROM db_collections WHERE error IS NULL),
a AS (SELECT DISTINCT * FROM db_awr_stats WHERE stat_name = 'DB time'),
j AS (
    SELECT ok.db_id, ok.snapshot_ts, a.instance_number, a.snap_id, a.end_interval_time, a.value
    FROM ok JOIN a ON a.db_id = ok.db_id
    WHERE a.begin_interval_time >= date_trunc('hour', ok.snapshot_ts - INTERVAL 2 HOUR)
      AND a.end_interval_time <= ok.snapshot_ts
),
d AS (
    SELECT *, value - lag(value) OVER (PARTITION BY db_id, snapshot_ts, instance_number ORDER BY snap_id) AS delta
    FROM j
),
k AS (
    SELECT db_id, snapshot_ts, instance_number, snap_id,
           CAST(CASE WHEN delta IS NULL OR delta < 0 THEN 0 ELSE delta END AS HUGEINT) AS delta
    FROM d WHERE end_interval_time > date_trunc('hour', snapshot_ts)
)
SELECT db_id, snapshot_ts, instance_number, snap_id,
       CAST((200 * delta + 60000000) // 120000000 AS DOUBLE) / 100 AS minutes,
       CASE WHEN (CAST((200 * delta + 60000000) // 120000000 AS DOUBLE) / 100) / 2 > 60 THEN 'WARNING' ELSE 'OK' END
           AS status
FROM k
