-- Account flags from the newest account-history row of the last four hours: N new, D deleted, C changed, E expiring.
WITH r AS (
    SELECT db_id, snapshot_ts, CASE WHEN regexp_full_match(trim(fields['recode_date'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(trim(fields['recode_date'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'T', ' ') AS TIMESTAMP) END AS recode_date,
           (CASE WHEN fields['new_user'] IS NULL OR length(fields['new_user']) <> 1 THEN 1 ELSE 0 END)
         + (CASE WHEN fields['deleted_user'] IS NULL OR length(fields['deleted_user']) <> 1 THEN 2 ELSE 0 END)
         + (CASE WHEN fields['status_changed'] IS NULL OR length(fields['status_changed']) <> 1 THEN 4 ELSE 0 END)
         + (CASE WHEN fields['near_expiry_date'] IS NULL OR length(fields['near_expiry_date']) <> 1 THEN 8 ELSE 0 END)
           AS code
    FROM db_view_rows WHERE view_name = 't_hist_user_state'
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY db_id, snapshot_ts ORDER BY recode_date DESC, code DESC) AS rk
    FROM r WHERE recode_date >= snapshot_ts - INTERVAL 4 HOUR AND recode_date <= snapshot_ts
)
SELECT db_id, snapshot_ts, CAST(code AS INTEGER) AS code,
       (CASE WHEN code & 1 > 0 THEN 'N' ELSE '' END) || (CASE WHEN code & 2 > 0 THEN 'D' ELSE '' END)
         || (CASE WHEN code & 4 > 0 THEN 'C' ELSE '' END) || (CASE WHEN code & 8 > 0 THEN 'E' ELSE '' END) AS letters,
       CASE WHEN code > 0 THEN 'WARNING' ELSE 'OK' END AS status
FROM k WHERE rk = 1
