-- uses: normalize_events, pair_relocations, pair_migrations, pair_clones, power_events, describe_events, lifecycle_messages
-- One run over the whole event log publishes the message of every lifecycle operation.
SELECT m.area, CAST(json_extract(m.value, '$.chain_id') AS BIGINT) AS chain_id, d.event_type, m.begin_event_id, m.value
FROM lifecycle_messages m JOIN describe_events d ON d.area = m.area AND d.begin_event_id = m.begin_event_id
