-- uses: normalize_events, pair_relocations, pair_migrations, pair_clones
-- Events of unknown type, and begin or end halves that no pairing used.
WITH used AS (
    SELECT area, begin_event_id AS event_id FROM pair_relocations UNION SELECT area, end_event_id FROM pair_relocations
    UNION SELECT area, begin_event_id FROM pair_migrations UNION SELECT area, end_event_id FROM pair_migrations
    UNION SELECT area, begin_event_id FROM pair_clones UNION SELECT area, end_event_id FROM pair_clones
),
halves AS (
    SELECT area, event_id FROM normalize_events
    WHERE event_type IN ('VmBeingRelocatedEvent', 'VmRelocatedEvent', 'VmBeingHotMigratedEvent', 'VmMigratedEvent',
                         'VmBeingClonedEvent', 'VmClonedEvent')
),
known AS (SELECT area, event_id FROM normalize_events)
SELECT v.area, v.event_id, v.event_type, 'unknown_type' AS reason
FROM vm_events v ANTI JOIN known k ON k.area = v.area AND k.event_id = v.event_id
UNION ALL
SELECT v.area, v.event_id, v.event_type, 'unpaired'
FROM vm_events v
JOIN (SELECT * FROM halves h ANTI JOIN used u ON u.area = h.area AND u.event_id = h.event_id) x
    ON x.area = v.area AND x.event_id = v.event_id
