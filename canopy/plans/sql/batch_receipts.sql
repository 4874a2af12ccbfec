-- One receipt per batch: accepted, rows inserted, failures in position order.
WITH b0 AS (
    SELECT batch_id, timezone('UTC', received_at) AS received_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM reading_batches
),
b AS (
    SELECT batch_id, received_at, body, coalesce(json_type(body) = 'ARRAY' AND json_array_length(body) > 0, false) AS valid
    FROM b0
),
l AS (SELECT batch_id, received_at, CAST(json_extract(body, '$[*]') AS JSON[]) AS elems FROM b WHERE valid),
it AS (
    SELECT batch_id, received_at, CAST(unnest(generate_series(0, len(elems) - 1)) AS INTEGER) AS pos, unnest(elems) AS e
    FROM l
),
f AS (
    SELECT batch_id, received_at, pos,
           json_type(e) = 'OBJECT' AS is_object,
           CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.codigo_sensor') = 'VARCHAR' THEN json_extract_string(e, '$.codigo_sensor') END AS code,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_type(e, '$.valor') END AS vt,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_extract(e, '$.valor') END AS vj,
           CASE WHEN json_type(e) = 'OBJECT' THEN json_type(e, '$.ts') END AS tt,
           CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.ts') = 'VARCHAR' THEN json_extract_string(e, '$.ts') END AS ts_text
    FROM it
),
cat AS (SELECT lower(regexp_replace(sensor_code, '^\s+|\s+$', '', 'g')) AS k, id AS sensor_id, site_id FROM sensors),
v AS (
    SELECT f.*, regexp_replace(code, '^\s+|\s+$', '', 'g') AS sensor_code,
           CASE WHEN vt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(vj AS DOUBLE)
                WHEN vt = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(vj, '$'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(json_extract_string(vj, '$'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS parsed
    FROM f
),
r AS (
    SELECT v.*, c.sensor_id, c.site_id,
           CASE
             WHEN NOT is_object THEN 'not_an_object'
             WHEN sensor_code IS NULL OR length(sensor_code) = 0 THEN 'empty_code'
             WHEN c.sensor_id IS NULL THEN 'unknown_code'
             WHEN vt IS NULL OR vt = 'NULL' THEN 'missing_value'
             WHEN parsed IS NULL OR isnan(parsed) OR isinf(parsed) THEN 'non_numeric_value'
             WHEN abs(parsed) >= 1000000 THEN 'value_out_of_range'
             WHEN tt IS NOT NULL AND tt <> 'NULL' AND NOT (ts_text IS NOT NULL AND length(regexp_replace(ts_text, '^\s+|\s+$', '', 'g')) = 0)
                  AND NOT coalesce(regexp_full_match(regexp_replace(ts_text, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                       AND TRY_CAST(regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) IS NOT NULL, false)
                  THEN 'bad_timestamp'
           END AS reason,
           CASE WHEN parsed IS NOT NULL AND NOT isnan(parsed) AND NOT isinf(parsed) AND abs(parsed) < 1000000 THEN parsed END AS value
    FROM v LEFT JOIN cat c ON CASE WHEN length(v.sensor_code) > 0 THEN lower(v.sensor_code) END = c.k
),
rej AS (
    SELECT batch_id, pos, sensor_code, reason FROM r WHERE reason IS NOT NULL
    UNION ALL
    SELECT batch_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'invalid_batch' FROM b WHERE NOT valid
)
SELECT b.batch_id,
       b.valid AND coalesce(bad.n, 0) = 0 AS ok,
       CAST(CASE WHEN b.valid AND coalesce(bad.n, 0) = 0 THEN coalesce(cnt.n, 0) ELSE 0 END AS INTEGER) AS inserted,
       coalesce(e.errors, []) AS errors
FROM b
LEFT JOIN (SELECT batch_id, count(*) AS n FROM r GROUP BY batch_id) cnt USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY batch_id) bad USING (batch_id)
LEFT JOIN (SELECT batch_id, list({'pos': pos, 'sensor_code': sensor_code, 'reason': reason} ORDER BY pos NULLS FIRST, sensor_code, reason) AS errors FROM rej GROUP BY batch_id) e USING (batch_id)
