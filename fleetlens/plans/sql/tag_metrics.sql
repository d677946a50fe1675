-- Tags of each bean name: '.', '|' and ':' become '_', parts split on ',' then '='; a repeated key keeps its last value.
WITH o AS (SELECT DISTINCT object_name FROM jvm_samples),
p AS (
    SELECT object_name, string_split(regexp_replace(object_name, '[.|:]', '_', 'g'), ',') AS parts FROM o
),
v AS (SELECT *, list_bool_and(list_transform(parts, lambda x: len(string_split(x, '=')) = 2)) AS valid FROM p),
e AS (SELECT object_name, unnest(parts) AS part, generate_subscripts(parts, 1) AS i FROM v WHERE valid),
last AS (
    SELECT object_name, split_part(part, '=', 1) AS k, arg_max(split_part(part, '=', 2), i) AS val
    FROM e GROUP BY ALL
)
SELECT object_name, map_from_entries(list({'key': k, 'value': val})) AS tags FROM last GROUP BY object_name
UNION ALL
SELECT object_name, NULL FROM v WHERE NOT valid
