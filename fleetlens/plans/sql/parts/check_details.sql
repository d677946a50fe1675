-- uses: tablespace_usage, tablespace_size, diskgroup_usage, recovery_area_usage, archive_dest_usage, archive_volume, session_waits, session_capacity, process_capacity, long_transactions, daily_commits, long_op_histogram, undo_health, undo_sizing, account_changes, cache_hit_ratios, db_time_load, recent_restarts, active_sessions, redo_rate, logical_read_rate, physical_read_rate, physical_write_rate, wait_class_time, archive_gaps, apply_lag, standby_dest_health, shipping_process_health, apply_process_health, config_drift
-- Every health check's detail rows as (collection, check, status).
SELECT db_id, snapshot_ts, "check", status FROM (
    SELECT db_id, snapshot_ts, 'tablespace_usage' AS "check", status FROM tablespace_usage
    UNION ALL SELECT db_id, snapshot_ts, 'tablespace_size' AS "check", status FROM tablespace_size
    UNION ALL SELECT db_id, snapshot_ts, 'diskgroup_usage' AS "check", status FROM diskgroup_usage
    UNION ALL SELECT db_id, snapshot_ts, 'recovery_area_usage' AS "check", status FROM recovery_area_usage
    UNION ALL SELECT db_id, snapshot_ts, 'archive_dest_usage' AS "check", status FROM archive_dest_usage
    UNION ALL SELECT db_id, snapshot_ts, 'archive_volume' AS "check", status FROM archive_volume
    UNION ALL SELECT db_id, snapshot_ts, 'session_waits' AS "check", status FROM session_waits
    UNION ALL SELECT db_id, snapshot_ts, 'session_capacity' AS "check", status FROM session_capacity
    UNION ALL SELECT db_id, snapshot_ts, 'process_capacity' AS "check", status FROM process_capacity
    UNION ALL SELECT db_id, snapshot_ts, 'long_transactions' AS "check", status FROM long_transactions
    UNION ALL SELECT db_id, snapshot_ts, 'daily_commits' AS "check", status FROM daily_commits
    UNION ALL SELECT db_id, snapshot_ts, 'long_op_histogram' AS "check", status FROM long_op_histogram
    UNION ALL SELECT db_id, snapshot_ts, 'undo_health' AS "check", status FROM undo_health
    UNION ALL SELECT db_id, snapshot_ts, 'undo_sizing' AS "check", status FROM undo_sizing
    UNION ALL SELECT db_id, snapshot_ts, 'account_changes' AS "check", status FROM account_changes
    UNION ALL SELECT db_id, snapshot_ts, 'cache_hit_ratios' AS "check", status FROM cache_hit_ratios
    UNION ALL SELECT db_id, snapshot_ts, 'db_time_load' AS "check", status FROM db_time_load
    UNION ALL SELECT db_id, snapshot_ts, 'recent_restarts' AS "check", status FROM recent_restarts
    UNION ALL SELECT db_id, snapshot_ts, 'active_sessions' AS "check", status FROM active_sessions
    UNION ALL SELECT db_id, snapshot_ts, 'redo_rate' AS "check", status FROM redo_rate
    UNION ALL SELECT db_id, snapshot_ts, 'logical_read_rate' AS "check", status FROM logical_read_rate
    UNION ALL SELECT db_id, snapshot_ts, 'physical_read_rate' AS "check", status FROM physical_read_rate
    UNION ALL SELECT db_id, snapshot_ts, 'physical_write_rate' AS "check", status FROM physical_write_rate
    UNION ALL SELECT db_id, snapshot_ts, 'wait_class_time' AS "check", status FROM wait_class_time
    UNION ALL SELECT db_id, snapshot_ts, 'archive_gaps' AS "check", status FROM archive_gaps
    UNION ALL SELECT db_id, snapshot_ts, 'apply_lag' AS "check", status FROM apply_lag
    UNION ALL SELECT db_id, snapshot_ts, 'standby_dest_health' AS "check", status FROM standby_dest_health
    UNION ALL SELECT db_id, snapshot_ts, 'shipping_process_health' AS "check", status FROM shipping_process_health
    UNION ALL SELECT db_id, snapshot_ts, 'apply_process_health' AS "check", status FROM apply_process_health
    UNION ALL SELECT db_id, snapshot_ts, 'config_drift' AS "check", status FROM config_drift
)
