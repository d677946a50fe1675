-- Processes per instance as a percentage of its process limit, graded at 80 and 90; no limit is critical.
WITH n AS (
    SELECT db_id, snapshot_ts, inst_id, count(*) AS n FROM db_view_rows WHERE view_name = 'gv$process' GROUP BY ALL
),
lim AS (
    SELECT db_id, snapshot_ts, inst_id, max(TRY_CAST(trim(fields['value'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0))) AS l
    FROM db_view_rows WHERE view_name = 'gv$parameter' AND fields['name'] = 'processes' GROUP BY ALL
),
j AS (
    SELECT n.db_id, n.snapshot_ts, n.inst_id, n.n, CAST(lim.l AS HUGEINT) AS l
    FROM n LEFT JOIN lim ON lim.db_id = n.db_id AND lim.snapshot_ts = n.snapshot_ts AND lim.inst_id = n.inst_id
),
u AS (
    SELECT *, CASE WHEN l IS NULL OR l = 0 THEN NULL
                   ELSE sign(l) * ((20000 * n + abs(l)) // (2 * abs(l))) END AS u
    FROM j
)
SELECT db_id, snapshot_ts, inst_id, n AS n_processes, CAST(l AS BIGINT) AS process_limit,
       CAST(u AS DOUBLE) / 100 AS used_pct,
       CASE WHEN u IS NULL OR u > 9000 THEN 'CRITICAL' WHEN u > 8000 THEN 'WARNING' ELSE 'OK' END AS status
FROM u
