-- Each distinct sample's numbers: a number as is, an object's numeric members one level down, otherwise NULL.
WITH s AS (SELECT DISTINCT * FROM jvm_samples),
k AS (SELECT *, CASE WHEN json_valid(value_json) THEN json_type(value_json::JSON) END AS t FROM s)
SELECT hostname, sample_ts, object_name, attribute, attribute AS field,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(value_json::JSON AS DOUBLE) END AS value
FROM k WHERE t IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT k.hostname, k.sample_ts, k.object_name, k.attribute, j.key, CAST(j.value AS DOUBLE)
FROM k, json_each(k.value_json) AS j
WHERE k.t = 'OBJECT' AND j.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
