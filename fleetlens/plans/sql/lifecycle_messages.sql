-- uses: normalize_events, pair_relocations, pair_migrations, pair_clones, power_events, describe_events
-- The JSON message of each lifecycle operation; clones also name the new VM.
WITH ops AS (
    SELECT area, chain_id, vm_id, begin_event_id, event_type, event_time, username, vm_name, NULL AS to_vm_name
    FROM pair_relocations
    UNION ALL SELECT area, chain_id, vm_id, begin_event_id, event_type, event_time, username, vm_name, NULL
    FROM pair_migrations
    UNION ALL SELECT area, chain_id, vm_id, begin_event_id, event_type, event_time, username, vm_name, to_vm_name
    FROM pair_clones
    UNION ALL SELECT area, chain_id, vm_id, event_id, event_type, event_time, username, vm_name, NULL
    FROM power_events
)
SELECT o.area, o.begin_event_id,
       CASE WHEN o.event_type = 'clone' THEN
           json_object('chain_id', o.chain_id, 'event_type', o.event_type,
                       '@timestamp', strftime(o.event_time, '%Y-%m-%d %H:%M:%S'), 'username', o.username,
                       'vm_id', o.vm_id, 'vm_name', o.vm_name, 'area', o.area, 'desc', d."desc",
                       'to_vm_name', o.to_vm_name)
       ELSE
           json_object('chain_id', o.chain_id, 'event_type', o.event_type,
                       '@timestamp', strftime(o.event_time, '%Y-%m-%d %H:%M:%S'), 'username', o.username,
                       'vm_id', o.vm_id, 'vm_name', o.vm_name, 'area', o.area, 'desc', d."desc")
       END::VARCHAR AS value
FROM ops o JOIN describe_events d ON d.area = o.area AND d.begin_event_id = o.begin_event_id
