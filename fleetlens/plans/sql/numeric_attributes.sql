-- Bean attributes with at least one sample whose value is a JSON number.
SELECT DISTINCT object_name, attribute
FROM jvm_samples
WHERE json_valid(value_json) AND json_type(value_json::JSON) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
