-- uses: audit_log
-- Disk rows of the highest VM on a storage unit that more than one audit row carries.
WITH lun AS (
    SELECT lun_uuid, max(vm_id) AS top FROM audit_log WHERE lun_uuid IS NOT NULL GROUP BY lun_uuid HAVING count(*) > 1
),
pairs AS (
    SELECT DISTINCT a.area, a.vm_id, a.update_key FROM audit_log a JOIN lun ON a.lun_uuid = lun.lun_uuid AND a.vm_id = lun.top
)
SELECT a.area, a.id, a.vm_id, a.update_key, true AS shared
FROM audit_log a JOIN pairs p ON a.area = p.area AND a.vm_id = p.vm_id AND a.update_key = p.update_key
WHERE a.hd_type = 'disk_space'
