-- The managed recovery process MRP0 per collection with standby processes: critical unless applying, warning if absent.
WITH ok AS (SELECT DISTINCT db_id, snapshot_ts FROM db_collections WHERE error IS NULL),
ms AS (SELECT * FROM db_view_rows WHERE view_name = 'v$managed_standby'),
has AS (SELECT DISTINCT ok.db_id, ok.snapshot_ts FROM ok JOIN ms ON ms.db_id = ok.db_id AND ms.snapshot_ts = ok.snapshot_ts),
mrp AS (SELECT * FROM ms WHERE fields['process'] = 'MRP0')
SELECT has.db_id, has.snapshot_ts, mrp.fields['pid'] AS pid, mrp.fields['status'] AS proc_status,
       CASE WHEN mrp.fields['status'] = 'APPLYING_LOG' THEN 'OK' ELSE 'CRITICAL' END AS status
FROM has JOIN mrp ON mrp.db_id = has.db_id AND mrp.snapshot_ts = has.snapshot_ts
UNION ALL
SELECT has.db_id, has.snapshot_ts, NULL, NULL, 'WARNING'
FROM has ANTI JOIN mrp ON mrp.db_id = has.db_id AND mrp.snapshot_ts = has.snapshot_ts
