-- Every ASM disk group row with whole GiB sizes and used percentage, graded at 80 and 90.
WITH g AS (
    SELECT db_id, snapshot_ts, fields['name'] AS name,
           TRY_CAST(trim(fields['total_mb'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS t,
           TRY_CAST(trim(fields['free_mb'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS HUGEINT) AS f
    FROM db_view_rows WHERE view_name = 'v$asm_diskgroup'
),
u AS (
    SELECT *, CASE WHEN t IS NULL OR t = 0 OR f IS NULL THEN NULL
                   ELSE sign(t - f) * sign(t) * ((20000 * abs(t - f) + abs(t)) // (2 * abs(t))) END AS u
    FROM g
)
SELECT db_id, snapshot_ts, name, CAST(floor(t / 1024) AS BIGINT) AS total_gb,
       CAST(floor((t - f) / 1024) AS BIGINT) AS used_gb, CAST(u AS DOUBLE) / 100 AS util_pct,
       CASE WHEN u IS NULL OR u > 9000 THEN 'CRITICAL' WHEN u > 8000 THEN 'WARNING' ELSE 'OK' END AS status
FROM u
