-- Archive log gaps per successful collection; any gap is critical.
WITH ok AS (SELECT DISTINCT db_id, snapshot_ts FROM db_collections WHERE error IS NULL),
g AS (SELECT db_id, snapshot_ts, count(*) AS n FROM db_view_rows WHERE view_name = 'v$archive_gap' GROUP BY ALL)
SELECT ok.db_id, ok.snapshot_ts, coalesce(g.n, 0) AS n_gaps,
       CASE WHEN coalesce(g.n, 0) > 0 THEN 'CRITICAL' ELSE 'OK' END AS status
FROM ok LEFT JOIN g USING (db_id, snapshot_ts)
