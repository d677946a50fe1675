-- Users and wait events of active sessions, counted by database and hour, with competition ranks.
WITH active AS (
  SELECT DISTINCT db_id, inst_id, sid, snapshot_ts, username, event, event_no FROM db_sessions
  WHERE status = 'ACTIVE' AND wait_class <> 'Idle'
), named AS (
  SELECT db_id, date_trunc('hour', snapshot_ts) AS hour, 'user' AS kind, nullif(trim(upper(username)), '') AS name FROM active
  UNION ALL
  SELECT db_id, date_trunc('hour', snapshot_ts), 'event', coalesce(event, CAST(event_no AS VARCHAR)) FROM active
), counted AS (
  SELECT db_id, hour, kind, name, count(*) AS n_sessions FROM named GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY db_id, hour, kind ORDER BY n_sessions DESC) AS rank FROM counted
