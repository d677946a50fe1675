-- uses: pair_relocations, pair_migrations
-- Where each VM ran, from when to when, by its moves in order of time.
WITH moves AS (
  SELECT area, vm_id, begin_event_id, event_time, from_host, from_ds, to_host, to_ds FROM pair_relocations
  UNION ALL
  SELECT area, vm_id, begin_event_id, event_time, from_host, from_ds, to_host, to_ds FROM pair_migrations
), ordered AS (
  SELECT *, row_number() OVER w AS n, lag(to_host) OVER w AS old_host, lag(to_ds) OVER w AS old_ds
  FROM moves WINDOW w AS (PARTITION BY area, vm_id ORDER BY event_time, begin_event_id)
), placements AS (
  SELECT area, vm_id, 0 AS n, CAST(NULL AS BIGINT) AS begin_event_id, from_host AS host_name, from_ds AS datastore_name,
         CAST(NULL AS TIMESTAMP) AS start_ts
  FROM ordered WHERE n = 1
  UNION ALL
  SELECT area, vm_id, n, begin_event_id, to_host, to_ds, event_time FROM ordered
  WHERE to_host IS DISTINCT FROM CASE WHEN n = 1 THEN from_host ELSE old_host END
     OR to_ds IS DISTINCT FROM CASE WHEN n = 1 THEN from_ds ELSE old_ds END
), gone AS (
  SELECT area, vm_id, arg_max(op, seq) AS op, arg_max(ts, seq) + INTERVAL 8 HOUR AS ts FROM vm_changes GROUP BY 1, 2
), timed AS (
  SELECT *, lead(n) OVER v AS following, lead(start_ts) OVER v AS next_ts
  FROM placements WINDOW v AS (PARTITION BY area, vm_id ORDER BY n)
)
SELECT t.area, t.vm_id, begin_event_id, host_name, datastore_name, start_ts,
       CASE WHEN following IS NOT NULL THEN next_ts WHEN g.op = 'DELETE' THEN greatest(g.ts, coalesce(start_ts, g.ts)) END AS end_ts
FROM timed t LEFT JOIN gone g ON t.area = g.area AND t.vm_id = g.vm_id
