-- uses: normalize_events, pair_relocations, pair_migrations, pair_clones, power_events
-- One line per lifecycle operation.
SELECT area, begin_event_id, event_type,
       'virtual machine ' || coalesce(vm_name, 'None') || ' relocate from ' || from_host || ',' || from_ds
           || ' to ' || to_host || ',' || to_ds AS "desc"
FROM pair_relocations
UNION ALL
SELECT area, begin_event_id, event_type,
       CASE WHEN from_host <> to_host THEN 'virtual machine ' || coalesce(vm_name, 'None') || ' migrate from '
                || from_host || ' to ' || to_host
            WHEN from_ds <> to_ds THEN 'virtual machine ' || coalesce(vm_name, 'None') || ' migrate from '
                || from_ds || ' to ' || to_ds
            ELSE '' END
FROM pair_migrations
UNION ALL
SELECT area, begin_event_id, event_type,
       'virtual machine clone from ' || coalesce(vm_name, 'None') || ',' || from_host || ' to '
           || coalesce(to_vm_name, 'None') || ',' || to_host
FROM pair_clones
UNION ALL
SELECT area, event_id, event_type, 'virtual machine ' || coalesce(vm_name, 'None') || ' ' || event_type
FROM power_events
