-- Sessions per instance as a percentage of its configured session limit, graded at 80 and 90.
WITH s AS (SELECT DISTINCT * FROM db_sessions),
n AS (SELECT db_id, snapshot_ts, inst_id, count(*) AS n_sessions FROM s GROUP BY ALL),
lim AS (
    SELECT db_id, snapshot_ts, inst_id,
           max(TRY_CAST(trim(fields['value'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0))) AS session_limit
    FROM db_view_rows
    WHERE view_name = 'gv$parameter' AND fields['name'] = 'sessions'
    GROUP BY ALL
),
j AS (
    SELECT n.*, CAST(lim.session_limit AS BIGINT) AS session_limit,
           CASE WHEN lim.session_limit IS NULL OR lim.session_limit = 0 THEN NULL
                ELSE round(n.n_sessions * 100.0 / lim.session_limit, 2) END AS used_pct
    FROM n LEFT JOIN lim USING (db_id, snapshot_ts, inst_id)
)
SELECT db_id, snapshot_ts, inst_id, n_sessions, session_limit, CAST(used_pct AS DOUBLE) AS used_pct,
       CASE WHEN used_pct IS NULL OR used_pct > 90 THEN 'CRITICAL' WHEN used_pct > 80 THEN 'WARNING' ELSE 'OK' END
           AS status
FROM j
