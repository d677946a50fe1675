-- uses: audit_log, vm_state, reconcile_ips, mark_shared_disks, normalize_changes, change_messages
-- One run from empty offsets publishes the message of every audit row.
SELECT area, id, value FROM change_messages
