-- uses: expand_watch_list, select_metrics, tag_metrics
-- One document per selected sample holding a number or numeric members: tags, the value, host and time;
-- on a name clash the later field wins.
WITH k AS (
    SELECT s.*, CASE WHEN json_valid(s.value_json) THEN json_type(s.value_json::JSON) END AS t, g.tags
    FROM select_metrics s JOIN tag_metrics g ON g.object_name = s.object_name
    WHERE g.tags IS NOT NULL
),
members AS (
    SELECT k.section, k.hostname, k.sample_ts, k.object_name, k.attribute, k.value_json,
           json_group_object(j.key, j.value::JSON) AS obj
    FROM k, json_each(k.value_json) AS j
    WHERE k.t = 'OBJECT' AND j.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    GROUP BY ALL
),
v AS (
    SELECT k.*, CASE WHEN k.t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN k.value_json::JSON ELSE m.obj END AS val
    FROM k LEFT JOIN members m ON m.section = k.section AND m.hostname = k.hostname AND m.sample_ts = k.sample_ts
        AND m.object_name = k.object_name AND m.attribute = k.attribute AND m.value_json = k.value_json
)
SELECT section, hostname, sample_ts, object_name, attribute,
       json_merge_patch(to_json(tags), json_object(attribute, val),
                        json_object('hostname', hostname, 'timestamp', strftime(sample_ts, '%Y-%m-%dT%H:%M:%S.%g')))::VARCHAR
           AS doc
FROM v WHERE val IS NOT NULL
