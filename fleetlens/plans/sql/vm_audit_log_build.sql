-- uses: audit_log
-- The stored audit log: the rows of the whole log.
SELECT * FROM audit_log
