-- Typed feature rows of every scoring request body; invalid bodies flagged.
WITH q0 AS (SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM score_requests),
q AS (SELECT request_id, body, json_type(body) AS t FROM q0),
arr AS (SELECT request_id, CAST(json_extract(body, '$[*]') AS JSON[]) AS elems FROM q WHERE t = 'ARRAY'),
ok_arr AS (SELECT request_id, elems FROM arr WHERE len(elems) > 0 AND list_bool_and([json_type(x) = 'OBJECT' for x in elems])),
objs AS (
    SELECT request_id, 0 AS idx, CAST(body AS JSON) AS e FROM q WHERE t = 'OBJECT'
    UNION ALL
    SELECT request_id, CAST(unnest(generate_series(0, len(elems) - 1)) AS INTEGER), unnest(elems) FROM ok_arr
)
SELECT request_id, CAST(idx AS INTEGER) AS idx, true AS valid,
       CASE WHEN json_type(e, '$.soil_temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.soil_temp') AS DOUBLE) END AS soil_temp,
       CASE WHEN json_type(e, '$.co2') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.co2') AS DOUBLE) END AS co2,
       CASE WHEN json_type(e, '$.air_temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.air_temp') AS DOUBLE) END AS air_temp,
       CASE WHEN json_type(e, '$.air_humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.air_humidity') AS DOUBLE) END AS air_humidity,
       CASE WHEN json_type(e, '$.soil_moisture') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.soil_moisture') AS DOUBLE) END AS soil_moisture,
       CASE WHEN json_type(e, '$.light') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.light') AS DOUBLE) END AS light
FROM objs
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), false, CAST(NULL AS DOUBLE) AS soil_temp, CAST(NULL AS DOUBLE) AS co2, CAST(NULL AS DOUBLE) AS air_temp, CAST(NULL AS DOUBLE) AS air_humidity, CAST(NULL AS DOUBLE) AS soil_moisture, CAST(NULL AS DOUBLE) AS light
FROM q WHERE request_id NOT IN (SELECT request_id FROM objs)
