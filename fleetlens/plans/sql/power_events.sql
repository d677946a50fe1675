-- Power events named reboot, shutdown or poweron, every row kept.
WITH e AS (
    SELECT *, CASE WHEN starts_with(event_type, 'vim.event.') THEN substr(event_type, 11) ELSE event_type END AS t
    FROM vm_events
)
SELECT area, event_id, chain_id, vm_id,
       CASE WHEN t IN ('VmGuestRebootEvent', 'VmResettingEvent') THEN 'reboot'
            WHEN t IN ('VmPoweredOffEvent', 'VmGuestShutdownEvent') THEN 'shutdown'
            ELSE 'poweron' END AS event_type,
       create_time + INTERVAL 8 HOUR AS event_time, coalesce(username, 'None') AS username, vm_name
FROM e
WHERE t IN ('VmGuestRebootEvent', 'VmResettingEvent', 'VmPoweredOffEvent', 'VmGuestShutdownEvent',
            'DrsVmPoweredOnEvent', 'VmPoweredOnEvent')
