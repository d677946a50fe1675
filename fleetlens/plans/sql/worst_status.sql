-- uses: session_waits
-- The worst status of the session-waits rows per collection, with row and non-OK counts.
SELECT db_id, snapshot_ts,
       CASE max(CASE status WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END)
           WHEN 2 THEN 'CRITICAL' WHEN 1 THEN 'WARNING' ELSE 'OK' END AS status,
       CAST(max(CASE status WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END) AS INTEGER) AS status_code,
       count(*) AS n_rows, count_if(status <> 'OK') AS n_bad
FROM session_waits GROUP BY ALL
