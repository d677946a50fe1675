-- Lifecycle events of the twelve types of interest, type prefix stripped, local time (UTC+8), names filled.
WITH e AS (
    SELECT *, CASE WHEN starts_with(event_type, 'vim.event.') THEN substr(event_type, 11) ELSE event_type END AS t
    FROM vm_events
)
SELECT area, event_id, chain_id, t AS event_type, create_time + INTERVAL 8 HOUR AS event_time,
       coalesce(username, 'None') AS username, vm_id, vm_name, coalesce(host_name, 'None') AS host_name,
       coalesce(datastore_name, 'None') AS datastore_name
FROM e
WHERE t IN ('VmBeingRelocatedEvent', 'VmRelocatedEvent', 'VmBeingHotMigratedEvent', 'VmMigratedEvent',
            'VmBeingClonedEvent', 'VmClonedEvent', 'VmGuestRebootEvent', 'VmResettingEvent', 'VmPoweredOffEvent',
            'VmGuestShutdownEvent', 'DrsVmPoweredOnEvent', 'VmPoweredOnEvent')
