-- Watched beans per host: exact names, or wildcard patterns of the same domain whose key=value parts all appear
-- ('*' any value); the highest matching position wins; a NULL list means the bean's numeric attributes.
WITH wl AS (
    SELECT section, position, object_name AS pattern, attributes,
           split_part(object_name, ':', 1) AS p_domain,
           string_split(regexp_replace(object_name, '^[^:]*:', ''), ',') AS p_parts,
           contains(object_name, '*') AND contains(object_name, ':')
             AND list_bool_and(list_transform(string_split(regexp_replace(object_name, '^[^:]*:', ''), ','),
                                              lambda x: len(string_split(x, '=')) = 2)) AS is_pattern
    FROM jvm_watch_list
),
b AS (
    SELECT DISTINCT section, hostname, object_name, split_part(object_name, ':', 1) AS b_domain,
           string_split(regexp_replace(object_name, '^[^:]*:', ''), ',') AS b_parts
    FROM jvm_samples
),
m AS (
    SELECT b.section, b.hostname, b.object_name, wl.position, wl.attributes
    FROM b JOIN wl ON b.section = wl.section AND b.object_name = wl.pattern WHERE NOT wl.is_pattern
    UNION ALL
    SELECT b.section, b.hostname, b.object_name, wl.position, wl.attributes
    FROM b JOIN wl ON b.section = wl.section AND b.b_domain = wl.p_domain
    WHERE wl.is_pattern AND list_bool_and(list_transform(wl.p_parts, lambda p: list_bool_or(list_transform(b.b_parts,
        lambda q: split_part(q, '=', 1) = split_part(p, '=', 1) AND (split_part(p, '=', 2) = '*' OR q = p)))))
),
chosen AS (SELECT section, hostname, object_name, arg_max(attributes, position) AS attributes, max(position) AS top
           FROM m GROUP BY ALL),
numeric AS (
    SELECT object_name, list_sort(list(DISTINCT attribute)) AS attrs FROM jvm_samples
    WHERE json_valid(value_json) AND json_type(value_json::JSON) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    GROUP BY ALL
)
SELECT c.section, c.hostname, c.object_name,
       CASE WHEN (SELECT w.attributes FROM wl w WHERE w.section = c.section AND w.position = c.top) IS NULL
            THEN coalesce(n.attrs, CAST([] AS VARCHAR[])) ELSE c.attributes END AS attributes
FROM chosen c LEFT JOIN numeric n ON n.object_name = c.object_name
