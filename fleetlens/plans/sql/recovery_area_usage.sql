-- Total used percentage of the recovery area per collection, graded at 80 and 90; unknown usage is critical.
WITH u AS (
    SELECT db_id, snapshot_ts,
           sum(TRY_CAST(trim(fields['percent_space_used'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 10))) AS used
    FROM db_view_rows WHERE view_name = 'v$recovery_area_usage' GROUP BY ALL
)
SELECT db_id, snapshot_ts, CAST(used AS DOUBLE) AS used_pct,
       CASE WHEN used IS NULL OR used > 90 THEN 'CRITICAL' WHEN used > 80 THEN 'WARNING' ELSE 'OK' END AS status
FROM u
