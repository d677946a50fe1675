-- uses: audit_log
-- VMs created, dropped and resized by site and local month.
SELECT * FROM (
  SELECT area, CAST(date_trunc('month', event_time + INTERVAL 8 HOUR) AS DATE) AS month,
         count(DISTINCT CASE WHEN op_type = 2 AND hd_type IN ('mem', 'cpu', 'nic', 'disk') THEN vm_id END) AS n_created,
         count(DISTINCT CASE WHEN op_type = 3 AND hd_type IN ('mem', 'cpu', 'nic', 'disk') THEN vm_id END) AS n_dropped,
         count(DISTINCT CASE WHEN op_type = 1 AND hd_type <> 'ip' THEN vm_id END) AS n_resized
  FROM audit_log GROUP BY 1, 2)
WHERE n_created + n_dropped + n_resized > 0
