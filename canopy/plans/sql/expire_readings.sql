-- Readings older than the retention period that raised no alert.
WITH j AS (
    SELECT r.id AS reading_id, r.sensor_id, timezone('UTC', r.ts) AS ts, r.value,
           CASE WHEN r.value IS NULL OR isnan(r.value) OR t.id IS NULL THEN NULL
                WHEN r.value < CAST(t.min_value AS DOUBLE) OR r.value > CAST(t.max_value AS DOUBLE) THEN 'out_of_range'
                WHEN upper(t.code) = 'SOIL_MOISTURE' AND r.value < 30 THEN 'low_moisture' END AS alert_type,
           CAST(t.min_value AS DOUBLE) AS lo, CAST(t.max_value AS DOUBLE) AS expected_max
    FROM readings r LEFT JOIN sensors s ON r.sensor_id = s.id LEFT JOIN sensor_types t ON s.sensor_type_id = t.id
)
SELECT reading_id AS id, sensor_id, ts FROM j
WHERE alert_type IS NULL AND ts < TIMESTAMP '2026-07-07 12:00:00' - to_days(CAST(coalesce((SELECT TRY_CAST(value AS BIGINT) FROM system_settings WHERE key = 'reading_retention_days' AND regexp_full_match(trim(value), '[0-9]+')), 365) AS INTEGER))
