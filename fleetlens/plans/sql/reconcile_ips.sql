-- uses: audit_log, vm_state
-- Each audit row takes its VM's current IP where it holds the placeholder or a different IP.
SELECT a.area, a.id, a.vm_id,
       CASE WHEN a.ip_addr IS NOT NULL AND s.ip_addr IS NOT NULL AND (a.ip_addr = '-1' OR a.ip_addr <> s.ip_addr)
            THEN s.ip_addr ELSE a.ip_addr END AS ip_addr
FROM audit_log a LEFT JOIN vm_state s ON s.area = a.area AND s.vm_id = a.vm_id
