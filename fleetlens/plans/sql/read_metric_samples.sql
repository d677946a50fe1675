-- Each distinct sample with the kind of its value and the value as a number where it is one.
WITH s AS (SELECT DISTINCT * FROM jvm_samples),
k AS (SELECT *, CASE WHEN value_json IS NULL THEN 'missing' WHEN NOT json_valid(value_json) THEN 'invalid'
                     ELSE json_type(value_json::JSON) END AS t FROM s)
SELECT section, hostname, sample_ts, object_name, attribute, value_json,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN t = 'VARCHAR' THEN 'string'
            WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array' WHEN t = 'NULL' THEN 'null'
            WHEN t = 'BOOLEAN' THEN 'boolean' ELSE t END AS value_kind,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(value_json::JSON AS DOUBLE) END
           AS number_value
FROM k
