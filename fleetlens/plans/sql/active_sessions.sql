-- Average active sessions over the long (over 50 s) metric interval, per collection and instance.
WITH m AS (
    SELECT db_id, snapshot_ts, inst_id,
           TRY_CAST(trim(fields['intsize_csec'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS BIGINT) AS intsize,
           TRY_CAST(trim(fields['value'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 10)) AS v
    FROM db_view_rows
    WHERE view_name = 'gv$sysmetric' AND fields['metric_name'] = 'Average Active Sessions'
)
SELECT db_id, snapshot_ts, inst_id, CAST(round(v, 2) AS DOUBLE) AS value, 'OK' AS status
FROM m WHERE intsize > 5000
