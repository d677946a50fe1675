-- User commits of the previous day (end times from yesterday 01:00 to today 01:00) per instance and in total;
-- each counter segment between restarts adds max - min, or max when it did not move.
WITH ok AS (SELECT DISTINCT db_id, snapshot_ts FROM db_collections WHERE error IS NULL),
a AS (SELECT DISTINCT * FROM db_awr_stats WHERE stat_name = 'user commits' AND value IS NOT NULL),
j AS (
    SELECT ok.db_id, ok.snapshot_ts, a.instance_number, date_trunc('minute', a.startup_time) AS startup, a.value
    FROM ok JOIN a ON a.db_id = ok.db_id
    WHERE a.end_interval_time >= CAST(CAST(ok.snapshot_ts AS DATE) AS TIMESTAMP) - INTERVAL 23 HOUR
      AND a.end_interval_time < CAST(CAST(ok.snapshot_ts AS DATE) AS TIMESTAMP) + INTERVAL 1 HOUR
      AND a.end_interval_time <= ok.snapshot_ts
),
seg AS (
    SELECT db_id, snapshot_ts, instance_number,
           CASE WHEN max(value) - min(value) = 0 THEN max(value) ELSE max(value) - min(value) END AS c
    FROM j GROUP BY db_id, snapshot_ts, instance_number, startup
),
inst AS (SELECT db_id, snapshot_ts, instance_number, sum(c) AS commits FROM seg GROUP BY ALL)
SELECT db_id, snapshot_ts, instance_number, CAST(commits AS BIGINT) AS commits, 'OK' AS status FROM inst
UNION ALL
SELECT db_id, snapshot_ts, NULL, CAST(sum(commits) AS BIGINT), 'OK' FROM inst GROUP BY db_id, snapshot_ts
