-- uses: tablespace_usage, tablespace_size, diskgroup_usage, recovery_area_usage, archive_dest_usage, archive_volume, session_waits, session_capacity, process_capacity, long_transactions, daily_commits, long_op_histogram, undo_health, undo_sizing, account_changes, cache_hit_ratios, db_time_load, recent_restarts, active_sessions, redo_rate, logical_read_rate, physical_read_rate, physical_write_rate, wait_class_time, archive_gaps, apply_lag, standby_dest_health, shipping_process_health, apply_process_health, config_drift, check_details, complete_verdicts
-- One overall state per collection: the worst verdict over its thirty checks, the checks at that level by name.
WITH known AS (SELECT DISTINCT db_id, snapshot_ts FROM db_collections),
code AS (
    SELECT r.db_id, r.snapshot_ts, r."check",
           max(CASE r.status WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END) AS c
    FROM check_details r SEMI JOIN known k ON k.db_id = r.db_id AND k.snapshot_ts = r.snapshot_ts
    GROUP BY ALL
    UNION ALL
    SELECT db_id, snapshot_ts, "check", CASE status WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END
    FROM complete_verdicts
),
worst AS (SELECT db_id, snapshot_ts, max(c) AS w FROM code GROUP BY ALL)
SELECT c.db_id, c.snapshot_ts,
       CASE w.w WHEN 2 THEN 'CRITICAL' WHEN 1 THEN 'WARNING' ELSE 'OK' END AS status,
       CAST(w.w AS INTEGER) AS status_code, count_if(c.c = 2) AS n_critical, count_if(c.c = 1) AS n_warning,
       coalesce(list_sort(list(DISTINCT c."check") FILTER (WHERE c.c = w.w AND w.w > 0)), CAST([] AS VARCHAR[]))
           AS worst_checks
FROM code c JOIN worst w ON w.db_id = c.db_id AND w.snapshot_ts = c.snapshot_ts
GROUP BY c.db_id, c.snapshot_ts, w.w
