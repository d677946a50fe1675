-- uses: audit_log, vm_state, reconcile_ips, mark_shared_disks, normalize_changes, change_messages, normalize_events, pair_relocations, pair_migrations, pair_clones, power_events, describe_events, lifecycle_messages
-- Change and lifecycle messages on one unkeyed topic.
SELECT 'vm-events' AS topic, CAST(NULL AS VARCHAR) AS key, value, 'change' AS kind FROM change_messages
UNION ALL
SELECT 'vm-events', NULL, value, 'lifecycle' FROM lifecycle_messages
