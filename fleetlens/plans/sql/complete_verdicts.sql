-- uses: tablespace_usage, tablespace_size, diskgroup_usage, recovery_area_usage, archive_dest_usage, archive_volume, session_waits, session_capacity, process_capacity, long_transactions, daily_commits, long_op_histogram, undo_health, undo_sizing, account_changes, cache_hit_ratios, db_time_load, recent_restarts, active_sessions, redo_rate, logical_read_rate, physical_read_rate, physical_write_rate, wait_class_time, archive_gaps, apply_lag, standby_dest_health, shipping_process_health, apply_process_health, config_drift, check_details
-- A verdict for each collection and check without detail rows: a failed collection is critical with its error,
-- otherwise the check's empty-result policy.
WITH coll AS (SELECT db_id, snapshot_ts, max(error) AS error FROM db_collections GROUP BY ALL),
checks AS (SELECT * FROM (VALUES ('tablespace_usage'), ('tablespace_size'), ('diskgroup_usage'), ('recovery_area_usage'), ('archive_dest_usage'), ('archive_volume'), ('session_waits'), ('session_capacity'), ('process_capacity'), ('long_transactions'), ('daily_commits'), ('long_op_histogram'), ('undo_health'), ('undo_sizing'), ('account_changes'), ('cache_hit_ratios'), ('db_time_load'), ('recent_restarts'), ('active_sessions'), ('redo_rate'), ('logical_read_rate'), ('physical_read_rate'), ('physical_write_rate'), ('wait_class_time'), ('archive_gaps'), ('apply_lag'), ('standby_dest_health'), ('shipping_process_health'), ('apply_process_health'), ('config_drift')) AS c("check")),
grid AS (SELECT coll.*, checks."check" FROM coll CROSS JOIN checks)
SELECT g.db_id, g.snapshot_ts, g."check",
       CASE WHEN g.error IS NOT NULL THEN 'CRITICAL'
            WHEN g."check" IN ('tablespace_size', 'archive_dest_usage', 'daily_commits', 'long_op_histogram', 'undo_health', 'undo_sizing', 'account_changes', 'apply_lag', 'standby_dest_health', 'shipping_process_health', 'apply_process_health') THEN 'WARNING'
            WHEN g."check" IN ('recovery_area_usage', 'config_drift') THEN 'CRITICAL' ELSE 'OK' END AS status,
       g.error AS message
FROM grid g
ANTI JOIN check_details r ON r.db_id = g.db_id AND r.snapshot_ts = g.snapshot_ts AND r."check" = g."check"
