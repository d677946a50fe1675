-- Five cache hit percentages per instance (low is bad: under 90 warns, under 80 is critical).
-- Buffer is rounded half up to 2 places; library, dictionary and latch are truncated; PGA is as reported.
WITH v AS (
    SELECT db_id, snapshot_ts, inst_id, view_name, fields['name'] AS name, fields['namespace'] AS namespace,
           TRY_CAST(trim(fields['value'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 10)) AS dec_value,
           TRY_CAST(trim(fields['value'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0)) AS value,
           TRY_CAST(trim(fields['pins'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0)) AS pins,
           TRY_CAST(trim(fields['reloads'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0)) AS reloads,
           TRY_CAST(trim(fields['gets'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0)) AS gets,
           TRY_CAST(trim(fields['getmisses'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0)) AS getmisses,
           TRY_CAST(trim(fields['misses'], ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS DECIMAL(38, 0)) AS misses
    FROM db_view_rows
    WHERE view_name IN ('gv$sysstat', 'gv$librarycache', 'gv$rowcache', 'gv$latch', 'gv$pgastat')
),
s AS (
    SELECT db_id, snapshot_ts, inst_id,
           CAST(sum(CASE WHEN name = 'physical reads' THEN value ELSE 0 END) AS HUGEINT) AS pr,
           CAST(sum(CASE WHEN name = 'db block gets' THEN value ELSE 0 END)
                + sum(CASE WHEN name = 'consistent gets' THEN value ELSE 0 END) AS HUGEINT) AS d
    FROM v WHERE view_name = 'gv$sysstat' GROUP BY ALL
),
m AS (
    SELECT db_id, snapshot_ts, inst_id, 'library' AS ratio, CAST(sum(reloads) AS HUGEINT) AS mi,
           CAST(sum(pins) AS HUGEINT) AS t FROM v WHERE view_name = 'gv$librarycache' GROUP BY ALL
    UNION ALL
    SELECT db_id, snapshot_ts, inst_id, 'dictionary', CAST(sum(getmisses) AS HUGEINT), CAST(sum(gets) AS HUGEINT)
    FROM v WHERE view_name = 'gv$rowcache' GROUP BY ALL
    UNION ALL
    SELECT db_id, snapshot_ts, inst_id, 'latch', CAST(sum(misses) AS HUGEINT), CAST(sum(gets) AS HUGEINT)
    FROM v WHERE view_name = 'gv$latch' GROUP BY ALL
),
r AS (
    SELECT db_id, snapshot_ts, inst_id, 'buffer' AS ratio,
           CASE WHEN d = 0 OR d IS NULL THEN NULL
                ELSE CAST(sign(d - pr) * sign(d) * ((20000 * abs(d - pr) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100
           END AS hit
    FROM s
    UNION ALL
    SELECT db_id, snapshot_ts, inst_id, ratio,
           CASE WHEN t = 0 OR t IS NULL THEN NULL
                ELSE CAST(sign(t - mi) * sign(t) * ((10000 * abs(t - mi)) // abs(t)) AS DOUBLE) / 100 END
    FROM m
    UNION ALL
    SELECT db_id, snapshot_ts, inst_id, 'pga', CAST(max(dec_value) AS DOUBLE)
    FROM v WHERE view_name = 'gv$pgastat' AND name = 'cache hit percentage' GROUP BY ALL
)
SELECT db_id, snapshot_ts, inst_id, ratio, hit AS hit_pct,
       CASE WHEN hit < 80 THEN 'CRITICAL' WHEN hit < 90 THEN 'WARNING' ELSE 'OK' END AS status
FROM r WHERE hit > 0
