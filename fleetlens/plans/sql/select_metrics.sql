-- uses: expand_watch_list
-- One row per distinct sample of a watched bean whose attribute is on its list.
WITH w AS (SELECT section, hostname, object_name, unnest(attributes) AS attribute FROM expand_watch_list)
SELECT DISTINCT s.section, s.hostname, s.sample_ts, s.object_name, s.attribute, s.value_json
FROM jvm_samples s
SEMI JOIN w ON w.section = s.section AND w.hostname = s.hostname AND w.object_name = s.object_name
    AND w.attribute = s.attribute
